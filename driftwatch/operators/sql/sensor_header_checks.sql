-- Timestamp field present, probe fields (ending in " m"), and probe names without a numeric height.
WITH s AS (
  SELECT campaign, path, regexp_extract(path, '([^/]*)$', 1) AS source_file,
         coalesce(header, []::VARCHAR[]) AS h
  FROM logger_files
  WHERE path = campaign || '/sensor_csvs/' || regexp_extract(path, '([^/]*)$', 1)
    AND ends_with(path, '.csv')
), p AS (
  SELECT *, list_filter(h, lambda x: ends_with(x, ' m')) AS probes FROM s
)
SELECT campaign, path, source_file,
       coalesce(list_contains(h, 'timestamp'), false) AS has_timestamp,
       probes AS probe_columns,
       CAST(len(probes) AS INTEGER) AS n_probes,
       list_filter(probes, lambda x: NOT regexp_full_match(regexp_extract(x, '^\s*(\S+)', 1),
                                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad_heights
FROM p
