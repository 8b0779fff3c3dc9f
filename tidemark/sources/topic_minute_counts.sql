WITH decoded AS (
  SELECT topic,
         CASE WHEN topic = 'legacy-requests' THEN epoch_ms("timestamp") ELSE epoch_us("timestamp") END AS us
  FROM broker_records
)
SELECT topic, make_timestamp(us - us % 60000000 + 60000000) AS range_end, CAST(count(*) AS BIGINT) AS count
FROM decoded
GROUP BY 1, 2
