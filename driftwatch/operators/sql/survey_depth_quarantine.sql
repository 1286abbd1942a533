-- Depth cells of each key's first sheet line that are neither blank nor a number.
WITH c AS (
  SELECT campaign, CAST(s AS INTEGER) AS slot, regexp_replace(cells[5 + 2 * s], '^\s+|\s+$', '', 'g') AS t
  FROM survey_rows, range(7) r(s)
  WHERE line_no = 0
), dates AS (
  SELECT campaign, slot,
         CASE
           WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE)
           WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
             regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
             lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') || '-' ||
             lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') AS DATE)
         END AS survey_date
  FROM c
), keyed AS (
  SELECT campaign, line_no, cells, regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS site_key
  FROM survey_rows WHERE line_no >= 1
), firsts AS (
  SELECT campaign, site_key, min(line_no) AS line_no
  FROM keyed WHERE site_key IS NOT NULL AND site_key <> '' GROUP BY campaign, site_key
), depths AS (
  SELECT k.campaign, k.site_key, k.line_no, CAST(s AS INTEGER) AS slot, k.cells[5 + 2 * s] AS cell,
         regexp_replace(k.cells[5 + 2 * s], '^\s+|\s+$', '', 'g') AS t
  FROM keyed k JOIN firsts f USING (campaign, site_key, line_no), range(7) r(s)
)
SELECT d.campaign, d.site_key, d.line_no, d.slot, dates.survey_date, d.cell
FROM depths d LEFT JOIN dates USING (campaign, slot)
WHERE d.t IS NOT NULL AND d.t <> '' AND NOT regexp_full_match(d.t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
