-- Every file against all files that arrived earlier under the same header, line by line.
WITH files AS (
  SELECT campaign, path, false AS is_upload, header, modified_at AS arrived FROM logger_files
  UNION ALL
  SELECT campaign, path, true, header, uploaded_at FROM upload_files
), lines AS (
  SELECT path, false AS is_upload, line_no, cells FROM logger_lines
  UNION ALL
  SELECT path, true, line_no, cells FROM upload_lines
), sized AS (
  SELECT f.*, coalesce(n, 0) AS n_lines
  FROM files f LEFT JOIN (SELECT path, is_upload, count(*) AS n FROM lines GROUP BY ALL) USING (path, is_upload)
), shared AS (
  SELECT a.path, a.is_upload, b.path AS other, b.is_upload AS other_upload, count(*) AS n_shared
  FROM lines a JOIN lines b ON a.line_no = b.line_no AND a.cells = b.cells
  WHERE a.path <> b.path OR a.is_upload <> b.is_upload
  GROUP BY ALL
), related AS (
  SELECT f.path, f.is_upload, o.path AS other, o.arrived,
         CASE WHEN n_shared = f.n_lines AND n_shared = o.n_lines THEN 1
              WHEN n_shared = f.n_lines THEN 2
              WHEN n_shared = o.n_lines THEN 3 END AS rank
  FROM shared s
  JOIN sized f ON f.path = s.path AND f.is_upload = s.is_upload
  JOIN sized o ON o.path = s.other AND o.is_upload = s.other_upload
  WHERE f.header IS NOT DISTINCT FROM o.header
    AND (o.arrived < f.arrived OR (o.arrived = f.arrived AND o.path < f.path))
), best AS (
  SELECT path, is_upload, rank, other
  FROM related WHERE rank IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path, is_upload ORDER BY rank, arrived, other) = 1
)
SELECT campaign, path, is_upload, n_lines,
       CASE WHEN n_lines = 0 THEN 'empty' ELSE coalesce(['copy', 'part', 'longer'][rank], 'new') END AS status,
       other AS match_path
FROM sized LEFT JOIN best USING (path, is_upload)
