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
         line, t[4] AS token,
         string_split(regexp_extract(line, '^[^"]*"([^"]*)"', 1), ' ')[2] AS word,
         regexp_extract(log_dir, '^/srv/logs/([^/]*)/', 1) AS host
  FROM parts
),
requests AS (
  SELECT host, moment, min(line) AS request,
         CASE WHEN split_part(substr(word, 2), '?', 1) = '' THEN 'index' ELSE split_part(substr(word, 2), '?', 1) END AS page
  FROM stamped
  WHERE stream = 'requests' AND moment IS NOT NULL AND starts_with(word, '/')
  GROUP BY host, moment, page
),
failures AS (
  SELECT log_dir, file_name, line_no, host, moment,
         CASE WHEN ends_with(token, ':') THEN substr(token, 1, length(token) - 1) END AS page
  FROM stamped
  WHERE stream = 'responses' AND moment IS NOT NULL
    AND NOT (contains(line, 'DEBUG') OR contains(line, 'INFO') OR contains(line, 'WARNING'))
)
SELECT f.log_dir, f.file_name, f.line_no, f.moment, f.page,
       r.moment AS request_moment, r.request, (epoch_us(f.moment) - epoch_us(r.moment)) // 1000000 AS gap_seconds
FROM failures f
ASOF LEFT JOIN requests r ON f.host = r.host AND f.page = r.page AND f.moment >= r.moment
