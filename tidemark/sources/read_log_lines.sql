WITH lines AS (
  SELECT log_dir, file_name, line_no, 'requests' AS stream,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM access_lines
  UNION ALL
  SELECT log_dir, file_name, line_no, 'responses' AS stream,
         regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line
  FROM app_lines
)
SELECT log_dir, file_name, line_no, stream, line FROM lines
