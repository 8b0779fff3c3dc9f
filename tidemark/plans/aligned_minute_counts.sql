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
)
SELECT make_timestamp(m) AS range_end,
       CAST(count(*) FILTER (WHERE stream = 'requests') AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE stream = 'responses') AS BIGINT) AS responses
FROM labelled
GROUP BY m
