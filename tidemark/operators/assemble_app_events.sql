WITH lines AS (
  SELECT log_dir, file_name, line_no,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line,
         regexp_replace(line, '[ \t\r\n\f\v]+$', '') AS indented,
         regexp_extract(file_name, '^(.*\.log)\.([0-9]+)$', 2) AS number,
         regexp_extract(file_name, '^(.*\.log)\.([0-9]+)$', 1) AS stem
  FROM app_lines
),
placed AS (
  SELECT *, regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(\s|$)') AS is_head,
         CASE WHEN number = '' THEN file_name ELSE stem END AS log,
         CASE WHEN number = '' THEN 1 ELSE -CAST(number AS HUGEINT) END AS age
  FROM lines
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_head) OVER (
           PARTITION BY log_dir, log ORDER BY age, file_name, line_no ROWS UNBOUNDED PRECEDING) AS event
  FROM placed
),
traces AS (
  SELECT log_dir, log, event, list(indented ORDER BY age, file_name, line_no) AS trace
  FROM numbered
  WHERE NOT is_head
  GROUP BY 1, 2, 3
),
events AS (
  SELECT h.log_dir, h.file_name, h.line_no,
         CASE WHEN regexp_full_match(string_split_regex(h.line, '\s+')[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(string_split_regex(h.line, '\s+')[1] || ' ' || string_split_regex(h.line, '\s+')[2], '%Y-%m-%d %H:%M:%S')
         END AS moment,
         h.line, coalesce(t.trace, []) AS trace
  FROM numbered h
  LEFT JOIN traces t ON h.log_dir = t.log_dir AND h.log = t.log AND h.event = t.event
  WHERE h.is_head
)
SELECT log_dir, file_name, line_no, moment, line, trace FROM events
