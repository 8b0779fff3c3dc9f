WITH lines AS (
  SELECT log_dir, file_name, line FROM access_lines
  UNION ALL
  SELECT log_dir, file_name, line FROM app_lines
),
arrived AS (
  SELECT log_dir, file_name, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS bytes
  FROM lines
  GROUP BY 1, 2
)
SELECT coalesce(a.log_dir, f.log_dir) AS log_dir,
       coalesce(a.file_name, f.file_name) AS file_name,
       coalesce(a.lines, 0) AS lines,
       CAST(coalesce(a.bytes, 0) AS BIGINT) AS arrived_bytes,
       f.size_bytes AS listed_bytes,
       CASE WHEN f.size_bytes IS NULL THEN 'unlisted'
            WHEN coalesce(a.bytes, 0) = f.size_bytes THEN 'complete'
            WHEN coalesce(a.bytes, 0) < f.size_bytes THEN 'missing'
            ELSE 'surplus' END AS status
FROM arrived a
FULL JOIN log_files f ON a.log_dir = f.log_dir AND a.file_name = f.file_name
WHERE contains(coalesce(a.file_name, f.file_name), 'log')
