WITH kept AS (
  SELECT CASE topic WHEN 'prod-requests' THEN 'requests' ELSE 'responses' END AS stream,
         epoch_us("timestamp") AS us
  FROM broker_records
  WHERE topic IN ('prod-requests', 'prod-responses')
    AND epoch_us("timestamp") > epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 30 DAY)
    AND NOT (topic = 'prod-responses' AND (value IS NULL
         OR contains(CAST(value AS VARCHAR), 'DEBUG')
         OR contains(CAST(value AS VARCHAR), 'INFO')
         OR contains(CAST(value AS VARCHAR), 'WARNING')))
),
labelled AS (
  SELECT stream, us - us % 60000000 + 60000000 AS m FROM kept
),
buckets AS (
  SELECT m AS b,
         count(*) FILTER (WHERE stream = 'requests') AS requests,
         count(*) FILTER (WHERE stream = 'responses') AS responses
  FROM labelled
  GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(b), max(b), 60000000)) AS b FROM buckets
)
SELECT make_timestamp(g.b) AS range_end,
       CAST(coalesce(c.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(c.responses, 0) AS BIGINT) AS responses
FROM grid g
LEFT JOIN buckets c ON g.b = c.b

