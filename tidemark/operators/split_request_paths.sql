WITH targets AS (
  SELECT log_dir, file_name, line_no,
         string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2] AS word
  FROM access_lines
),
t AS (
  SELECT log_dir, file_name, line_no,
         CASE WHEN starts_with(word, '/') THEN substr(word, 2) END AS rest
  FROM targets
)
SELECT log_dir, file_name, line_no,
       CASE WHEN rest IS NULL THEN NULL
            WHEN split_part(rest, '?', 1) = '' THEN 'index'
            ELSE split_part(rest, '?', 1) END AS page,
       CASE WHEN rest IS NULL THEN NULL
            WHEN strpos(rest, '?') > 0 THEN substr(rest, strpos(rest, '?') + 1)
            ELSE '' END AS param
FROM t
