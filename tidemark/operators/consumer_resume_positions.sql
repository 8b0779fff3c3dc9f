WITH latest AS (
  SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS position
  FROM consumer_commits
  GROUP BY 1, 2, 3
),
ends AS (
  SELECT topic, partition, max("offset") + 1 AS end_offset
  FROM broker_records
  GROUP BY 1, 2
)
SELECT l.group_id, l.topic, l.partition, CAST(l.position AS BIGINT) AS position,
       CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       CAST(greatest(coalesce(e.end_offset, 0) - l.position, 0) AS BIGINT) AS remaining
FROM latest l
LEFT JOIN ends e ON l.topic = e.topic AND l.partition = e.partition
