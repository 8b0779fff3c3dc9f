SELECT a.log_dir, a.file_name,
       CAST(row_number() OVER (PARTITION BY a.log_dir, a.file_name ORDER BY a.line_no) - 1 AS INTEGER) AS item,
       'prod-responses' AS topic,
       regexp_replace(a.line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS value,
       f.modification_time AS time
FROM app_lines a
LEFT JOIN log_files f ON a.log_dir = f.log_dir AND a.file_name = f.file_name
