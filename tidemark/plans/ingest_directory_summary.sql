WITH lines AS (
  SELECT log_dir, file_name, line_no, 'requests' AS stream,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM access_lines
  UNION ALL
  SELECT log_dir, file_name, line_no, 'responses' AS stream,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM app_lines
),
tokens AS (
  SELECT *, string_split_regex(line, '\s+') AS t FROM lines
),
parts AS (
  SELECT *,
         rtrim(t[5], ']') AS z,
         try(make_timestamp(
           CAST(substr(t[4], 9, 4) AS BIGINT),
           list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                         substr(t[4], 5, 3)),
           CAST(substr(t[4], 2, 2) AS BIGINT),
           CAST(substr(t[4], 14, 2) AS BIGINT),
           CAST(substr(t[4], 17, 2) AS BIGINT),
           CAST(substr(t[4], 20, 2) AS DOUBLE))) AS local_time
  FROM tokens
),
stamped AS (
  SELECT log_dir, file_name, line_no, stream,
         CASE
           WHEN stream = 'requests' THEN
             CASE WHEN regexp_full_match(t[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND regexp_full_match(t[5], '[+-][0-9]{2}(:?[0-9]{2})?\]')
                  THEN make_timestamp(epoch_us(local_time)
                       - (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(z, 2, 2) AS BIGINT) * 60
                            + CASE length(z) WHEN 3 THEN 0
                                             WHEN 5 THEN CAST(substr(z, 4, 2) AS BIGINT)
                                             ELSE CAST(substr(z, 5, 2) AS BIGINT) END) * 60000000)
             END
           ELSE
             CASE WHEN regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND regexp_full_match(t[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(t[1] || ' ' || t[2], '%Y-%m-%d %H:%M:%S')
             END
         END AS moment,
         line
  FROM parts
),
candidates AS (
  SELECT f.log_dir, f.file_name, coalesce(m.mark, 0.0) AS mark
  FROM log_files f
  LEFT JOIN ingest_marks m ON f.log_dir = m.log_dir
  WHERE contains(f.file_name, 'log') AND epoch_us(f.modification_time) / 1e6 >= coalesce(m.mark, 0.0)
),
candidate_lines AS (
  SELECT s.*, c.mark,
         CASE WHEN s.moment IS NULL THEN 'rejected'
              WHEN epoch(s.moment) > c.mark THEN 'published'
              ELSE 'skipped' END AS status
  FROM stamped s
  JOIN candidates c ON s.log_dir = c.log_dir AND s.file_name = c.file_name
),
summary AS (
  SELECT log_dir, stream,
         CAST(count(*) FILTER (WHERE status = 'published') AS BIGINT) AS published,
         CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected,
         arg_min(line, (moment, line)) FILTER (WHERE status = 'published') AS first_line,
         arg_max(line, (moment, line)) FILTER (WHERE status = 'published') AS last_line,
         max(moment) FILTER (WHERE status = 'published') AS newest,
         max(mark) AS mark
  FROM candidate_lines
  GROUP BY log_dir, stream
)
SELECT log_dir, stream, published, rejected, first_line, last_line, newest, mark,
       greatest(mark, coalesce(CAST(epoch(newest) AS DOUBLE), 0.0)) AS next_mark
FROM summary
