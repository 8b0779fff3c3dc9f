WITH kept AS (
  SELECT topic, epoch_us("timestamp") AS us
  FROM broker_records
  WHERE topic IN ('prod-requests', 'prod-responses')
    AND epoch_us("timestamp") > epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 30 DAY)
    AND NOT (topic = 'prod-responses' AND (value IS NULL
         OR contains(CAST(value AS VARCHAR), 'DEBUG')
         OR contains(CAST(value AS VARCHAR), 'INFO')
         OR contains(CAST(value AS VARCHAR), 'WARNING')))
),
labelled AS (
  SELECT topic, us - us % 60000000 + 60000000 AS m FROM kept
),
units AS (
  SELECT * FROM (VALUES ('minute', 60000000), ('hour', 3600000000), ('day', 86400000000)) AS u(unit, size)
)
SELECT unit, make_timestamp(m - m % size) AS range_end,
       count(*) FILTER (WHERE topic = 'prod-requests') AS requests,
       count(*) FILTER (WHERE topic = 'prod-responses') AS responses
FROM labelled, units
GROUP BY 1, 2
