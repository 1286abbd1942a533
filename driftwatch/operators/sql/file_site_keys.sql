-- Site key: first run of digits in the file name; site id: that key as an integer.
WITH s AS (
  SELECT campaign, path, regexp_extract(path, '([^/]*)$', 1) AS source_file
  FROM logger_files
  WHERE path = campaign || '/sensor_csvs/' || regexp_extract(path, '([^/]*)$', 1)
    AND ends_with(path, '.csv')
)
SELECT campaign, path, source_file,
       nullif(regexp_extract(source_file, '([0-9]+)', 1), '') AS site_key,
       TRY_CAST(nullif(regexp_extract(source_file, '([0-9]+)', 1), '') AS BIGINT) AS site_id
FROM s
