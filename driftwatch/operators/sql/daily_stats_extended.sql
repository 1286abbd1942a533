-- Daily mean, min, max and sample variance per probe and local day of files that parse completely.
WITH f AS (
  SELECT campaign, path, regexp_extract(path, '([^/]*)$', 1) AS source_file, header,
         list_position(header, 'timestamp') AS tp
  FROM logger_files
  WHERE ((path = campaign || '/sensor_csvs/' || regexp_extract(path, '([^/]*)$', 1) AND ends_with(path, '.csv'))
         OR path = campaign || '/2024.csv')
    AND list_contains(header, 'timestamp')
), idx AS (
  SELECT path, header, unnest(range(1, len(header) + 1)) AS pos FROM f
), probes AS (
  SELECT path, CAST(pos AS INTEGER) AS pos, header[pos] AS probe,
         CASE WHEN regexp_full_match(regexp_extract(header[pos], '^\s*(\S+)', 1), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_extract(header[pos], '^\s*(\S+)', 1) AS DOUBLE) END AS height
  FROM idx WHERE ends_with(header[pos], ' m')
), l AS (
  SELECT f.campaign, f.source_file, l.path, l.line_no, l.cells, l.cells[f.tp] AS ts_text
  FROM logger_lines l JOIN f USING (path)
), p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(ts_text, '([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN TRY_CAST(substr(ts_text, 1, 10) || ' ' || substr(ts_text, 12, 8) AS TIMESTAMP)
      WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
        THEN TRY_CAST(substr(ts_text, 7, 4) || '-' || substr(ts_text, 1, 2) || '-' || substr(ts_text, 4, 2) || ' ' ||
                      substr(ts_text, 12, 5) || ':00' AS TIMESTAMP)
    END AS clock,
    CASE
      WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
        THEN (CASE WHEN substr(ts_text, 20, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(ts_text, 21, 2) AS INTEGER) * 60 + CAST(substr(ts_text, 24, 2) AS INTEGER))
      ELSE 0
    END AS offset_min
  FROM l
), t AS (
  SELECT *,
         CASE WHEN ts_text IS NULL OR ts_text = '' THEN 'missing' WHEN clock IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
         CAST(timezone('America/Anchorage', timezone('UTC', clock - to_minutes(offset_min))) AS DATE) AS local_date
  FROM p
), c AS (
  SELECT t.campaign, t.source_file, t.path, t.status, t.local_date, pr.probe, pr.height, t.cells[pr.pos] AS cell
  FROM t JOIN probes pr USING (path)
), v AS (
  SELECT *,
         CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(cell AS DOUBLE) END AS temp,
         (cell IS NOT NULL AND cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
          AND NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS is_bad
  FROM c
), rejected AS (
  SELECT path FROM t WHERE status = 'bad'
  UNION SELECT path FROM v WHERE is_bad
  UNION SELECT path FROM probes WHERE height IS NULL
)
SELECT campaign, path, source_file, local_date, probe, height AS height_m,
       avg(temp) AS t_mean, min(temp) AS t_min, max(temp) AS t_max, var_samp(temp) AS t_var, count(temp) AS n_values
FROM v
WHERE status = 'ok' AND path NOT IN (SELECT path FROM rejected)
GROUP BY campaign, path, source_file, local_date, probe, height
