WITH kept AS (
  SELECT stream, us FROM (
    SELECT CASE topic WHEN 'prod-requests' THEN 'requests' ELSE 'responses' END AS stream,
           epoch_us("timestamp") AS us,
           regexp_replace(
             string_split_regex(regexp_replace(CAST(value AS VARCHAR), '^\s+|\s+$', '', 'g'), '\s+')[3],
             '^\[|\]$', '', 'g') AS level
    FROM broker_records
    WHERE topic IN ('prod-requests', 'prod-responses')
      AND epoch_us("timestamp") > epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 30 DAY)
  )
  WHERE stream = 'requests' OR coalesce(level IN ('DEBUG', 'INFO', 'WARNING'), false)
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
