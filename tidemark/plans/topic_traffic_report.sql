WITH decoded AS (
  SELECT topic,
         CASE WHEN topic = 'legacy-requests' THEN epoch_ms("timestamp") ELSE epoch_us("timestamp") END AS us,
         value
  FROM broker_records
),
kept AS (
  SELECT topic, us FROM decoded
  WHERE us > epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 30 DAY)
    AND NOT (topic LIKE '%responses' AND (value IS NULL
         OR contains(CAST(value AS VARCHAR), 'DEBUG')
         OR contains(CAST(value AS VARCHAR), 'INFO')
         OR contains(CAST(value AS VARCHAR), 'WARNING')))
),
hours AS (
  SELECT topic, (us - us % 60000000 + 60000000) - (us - us % 60000000 + 60000000) % 3600000000 AS b,
         count(*) AS n
  FROM kept
  GROUP BY 1, 2
),
grid AS (
  SELECT unnest(generate_series(min(b), max(b), 3600000000)) AS b FROM hours
),
topics AS (
  SELECT DISTINCT topic FROM hours
)
SELECT make_timestamp(g.b) AS range_end, t.topic, CAST(coalesce(h.n, 0) AS BIGINT) AS count
FROM grid g
CROSS JOIN topics t
LEFT JOIN hours h ON h.b = g.b AND h.topic = t.topic
WHERE g.b >= epoch_us(TIMESTAMP '2026-12-05 00:10:30' - INTERVAL 1 DAY)
