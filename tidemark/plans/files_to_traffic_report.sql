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
kept AS (
  SELECT stream, epoch_us(moment) AS us
  FROM stamped
  WHERE moment IS NOT NULL
    AND moment > TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 30 DAY
    AND NOT (stream = 'responses'
             AND (contains(line, 'DEBUG') OR contains(line, 'INFO') OR contains(line, 'WARNING')))
),
labelled AS (
  SELECT stream, us - us % 60000000 + 60000000 AS m FROM kept
),
buckets AS (
  SELECT m - m % 3600000000 AS b,
         count(*) FILTER (WHERE stream = 'requests') AS requests,
         count(*) FILTER (WHERE stream = 'responses') AS responses
  FROM labelled
  GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(b), max(b), 3600000000)) AS b FROM buckets
)
SELECT make_timestamp(g.b) AS range_end,
       CAST(coalesce(c.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(c.responses, 0) AS BIGINT) AS responses
FROM grid g
LEFT JOIN buckets c ON g.b = c.b
WHERE g.b >= epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 1 DAY)
