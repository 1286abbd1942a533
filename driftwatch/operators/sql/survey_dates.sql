-- The seven survey dates on line 0 of each sheet, at zero-based positions 4, 6, ..., 16.
WITH c AS (
  SELECT campaign, CAST(s AS INTEGER) AS slot, cells[5 + 2 * s] AS cell,
         regexp_replace(cells[5 + 2 * s], '^\s+|\s+$', '', 'g') AS t
  FROM survey_rows, range(7) r(s)
  WHERE line_no = 0
)
SELECT campaign, slot, cell,
       CASE
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE)
         WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
           regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) || '-' ||
           lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1), 2, '0') || '-' ||
           lpad(regexp_extract(t, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2), 2, '0') AS DATE)
       END AS survey_date
FROM c
