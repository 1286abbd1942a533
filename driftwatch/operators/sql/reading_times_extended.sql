-- Reading timestamps as instants (UTC unless an offset is written) and their America/Anchorage local time.
WITH f AS (
  SELECT campaign, path, list_position(header, 'timestamp') AS tp
  FROM logger_files
  WHERE ((path = campaign || '/sensor_csvs/' || regexp_extract(path, '([^/]*)$', 1) AND ends_with(path, '.csv'))
         OR path = campaign || '/2024.csv')
    AND list_contains(header, 'timestamp')
), l AS (
  SELECT f.campaign, l.path, l.line_no, l.cells[f.tp] AS ts_text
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
), u AS (
  SELECT *, clock - to_minutes(offset_min) AS utc FROM p
)
SELECT campaign, path, line_no, ts_text,
       CASE WHEN clock IS NOT NULL THEN utc END AS ts_utc,
       CASE WHEN clock IS NOT NULL THEN timezone('America/Anchorage', timezone('UTC', utc)) END AS ts_local,
       CASE WHEN clock IS NOT NULL THEN CAST(timezone('America/Anchorage', timezone('UTC', utc)) AS DATE) END AS local_date,
       CASE WHEN ts_text IS NULL OR ts_text = '' THEN 'missing' WHEN clock IS NOT NULL THEN 'ok' ELSE 'bad' END AS status
FROM u
