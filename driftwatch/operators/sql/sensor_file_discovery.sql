-- Sensor CSV files: <campaign>/sensor_csvs/<name>.csv directly in the folder.
SELECT campaign, regexp_extract(path, '([^/]*)$', 1) AS source_file, path
FROM logger_files
WHERE path = campaign || '/sensor_csvs/' || regexp_extract(path, '([^/]*)$', 1)
  AND ends_with(path, '.csv')
