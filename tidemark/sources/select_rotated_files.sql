WITH candidates AS (
  SELECT f.log_dir, f.file_name,
         CASE WHEN regexp_full_match(string_split(f.file_name, '.log.')[-1], '[0-9]+')
                   AND contains(f.file_name, '.log.')
              THEN CAST(string_split(f.file_name, '.log.')[-1] AS HUGEINT) ELSE 0 END AS rotation
  FROM log_files f
  LEFT JOIN ingest_marks m ON f.log_dir = m.log_dir
  WHERE contains(f.file_name, 'log') AND epoch_us(f.modification_time) / 1e6 >= coalesce(m.mark, 0.0)
),
ranked AS (
  SELECT log_dir, file_name,
         CAST(row_number() OVER (PARTITION BY log_dir ORDER BY rotation, file_name) AS INTEGER) AS rank
  FROM candidates
)
SELECT log_dir, file_name, rank FROM ranked WHERE rank <= 3
