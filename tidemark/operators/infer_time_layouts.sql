WITH lines AS (
  SELECT log_dir, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line FROM access_lines
  UNION ALL
  SELECT log_dir, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS line FROM app_lines
),
tokens AS (
  SELECT log_dir,
         list_transform(list_slice(string_split_regex(line, '\s+'), 1, 5),
                        lambda t: regexp_replace(t, '[^A-Za-z0-9_/:+,.-]', '', 'g')) AS t
  FROM lines
),
tagged AS (
  SELECT log_dir,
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
)
SELECT log_dir, layout, lines
FROM counted
QUALIFY row_number() OVER (PARTITION BY log_dir ORDER BY lines DESC, layout ASC) = 1
