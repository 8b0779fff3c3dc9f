WITH files AS (
  SELECT 'requests' AS stream, * FROM log_files UNION ALL SELECT 'responses', * FROM log_files UNION ALL SELECT 'services', * FROM service_files
),
marks AS (
  SELECT log_dir, mark FROM ingest_marks UNION ALL SELECT log_dir, mark FROM service_marks
),
candidates AS (
  SELECT f.stream, f.log_dir, f.file_name, coalesce(m.mark, 0.0) AS mark
  FROM files f LEFT JOIN marks m ON f.log_dir = m.log_dir
  WHERE contains(f.file_name, 'log') AND epoch_us(f.modification_time) / 1e6 >= coalesce(m.mark, 0.0)
),
every_line AS (
  SELECT 'requests' AS stream, log_dir, file_name, line_no, line FROM access_lines
  UNION ALL SELECT 'responses', log_dir, file_name, line_no, line FROM app_lines
  UNION ALL SELECT 'services', log_dir, file_name, line_no, line FROM service_lines
),
lines AS (
  SELECT log_dir, file_name, line_no, stream, mark,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM every_line JOIN candidates USING (stream, log_dir, file_name)
),
tokens AS (
  SELECT log_dir, file_name, line_no, stream, mark, line,
         list_transform(list_slice(string_split_regex(line, '\s+'), 1, 5),
                        lambda t: regexp_replace(t, '[^A-Za-z0-9_/:+,.-]', '', 'g')) AS t
  FROM lines
),
tagged AS (
  SELECT log_dir, file_name, line_no, stream, mark, line, t,
         list_filter(
           list_transform(t, lambda x, i: {
             'pos': CAST(i - 1 AS INTEGER),
             'fmt': CASE
               WHEN regexp_full_match(x, '(0[1-9]|[12][0-9]|3[01])/[A-Za-z]{3}/[0-9]{4}') THEN 'dd/MMM/yyyy'
               WHEN regexp_full_match(x, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN 'yyyy-MM-dd'
               WHEN regexp_full_match(x, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'H:mm:ss'
               WHEN regexp_full_match(x, '(0[1-9]|[12][0-9]|3[01])/[A-Za-z]{3}/[0-9]{4}:([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN 'dd/MMM/yyyy:H:mm:ss'
               WHEN regexp_full_match(x, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 'H:mm'
               WHEN regexp_full_match(x, '[+-]([0-9]{2}:[0-9]{2}|[0-9]{4}|[0-9]{2})') THEN 'zone'
             END}),
           lambda e: e.fmt IS NOT NULL) AS layout
  FROM tokens
),
counted AS (
  SELECT log_dir, layout, count(*) AS lines
  FROM tagged
  WHERE list_bool_or(list_transform(layout, lambda e: e.fmt IN ('dd/MMM/yyyy', 'yyyy-MM-dd', 'dd/MMM/yyyy:H:mm:ss')))
  GROUP BY log_dir, layout
),
layouts AS (
  SELECT log_dir, layout
  FROM counted
  QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY lines DESC, layout ASC) = 1
),
timed AS (
  SELECT log_dir, layout FROM layouts
  WHERE len(list_filter(layout, lambda e: e.fmt IN ('dd/MMM/yyyy', 'yyyy-MM-dd', 'dd/MMM/yyyy:H:mm:ss'))) = 1
    AND len(list_filter(layout, lambda e: e.fmt IN ('H:mm:ss', 'dd/MMM/yyyy:H:mm:ss', 'H:mm'))) <= 1
    AND len(list_filter(layout, lambda e: e.fmt = 'zone')) <= 1
),
picked AS (
  SELECT g.log_dir, g.file_name, g.line_no, g.stream, g.mark, g.line,
         d.layout IS NOT NULL AND list_has_all(g.layout, d.layout) AS has_layout,
         list_filter(d.layout, lambda e: e.fmt IN ('dd/MMM/yyyy', 'yyyy-MM-dd', 'dd/MMM/yyyy:H:mm:ss'))[1] AS de,
         list_filter(d.layout, lambda e: e.fmt IN ('H:mm:ss', 'dd/MMM/yyyy:H:mm:ss', 'H:mm'))[1] AS te,
         list_filter(d.layout, lambda e: e.fmt = 'zone')[1] AS ze,
         g.t
  FROM tagged g LEFT JOIN timed d ON g.log_dir = d.log_dir
),
fields AS (
  SELECT *, t[de.pos + 1] AS dtok,
         CASE WHEN te IS NULL THEN '00:00:00' WHEN te.fmt = 'dd/MMM/yyyy:H:mm:ss' THEN substr(t[te.pos + 1], 13) ELSE t[te.pos + 1] END AS ttok,
         coalesce(t[ze.pos + 1], '+00:00') AS ztok
  FROM picked
),
canonical AS (
  SELECT *,
         CASE WHEN de.fmt = 'yyyy-MM-dd' THEN dtok
              ELSE substr(dtok, 8, 4) || '-'
                   || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct',
                                               'Nov', 'Dec'], substr(dtok, 4, 3)) AS VARCHAR), 2, '0')
                   || '-' || substr(dtok, 1, 2) END AS day_text,
         lpad(split_part(ttok, ':', 1), 2, '0') || ':' || split_part(ttok, ':', 2) || ':'
           || CASE WHEN te.fmt = 'H:mm' THEN '00' ELSE split_part(ttok, ':', 3) END AS time_text,
         CASE length(ztok)
           WHEN 3 THEN ztok || ':00'
           WHEN 5 THEN substr(ztok, 1, 3) || ':' || substr(ztok, 4, 2)
           ELSE ztok END AS zone_text
  FROM fields
),
stamped AS (
  SELECT *, CASE WHEN has_layout THEN
         CAST(try_strptime(day_text || ' ' || time_text || ' ' || zone_text, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP)
       END AS moment
  FROM canonical
)
SELECT log_dir, file_name, line_no, stream, moment, line
FROM stamped
WHERE floor(epoch(moment)) > mark
