WITH latest AS (
  SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS position
  FROM consumer_commits
  GROUP BY 1, 2, 3
),
pairs AS (
  SELECT DISTINCT group_id, topic FROM consumer_commits
),
unread AS (
  SELECT p.group_id, r.topic, r.partition, r."offset", r."timestamp" AS ts, r.value,
         row_number() OVER (PARTITION BY p.group_id, r.topic ORDER BY r.partition, r."offset") AS n
  FROM broker_records r
  JOIN pairs p ON r.topic = p.topic
  LEFT JOIN latest l ON l.group_id = p.group_id AND l.topic = r.topic AND l.partition = r.partition
  WHERE r."offset" >= coalesce(l.position, 0)
)
SELECT group_id, topic, partition, "offset",
       CAST(CASE WHEN topic = 'legacy-requests' THEN epoch_ms(ts) // 1000000 ELSE epoch_ms(ts) // 1000 END AS BIGINT)
         AS epoch_seconds,
       CASE WHEN length(decode(value)) > 100 THEN substr(decode(value), 1, 98) || '...' ELSE decode(value) END
         AS preview
FROM unread
WHERE n <= 3
