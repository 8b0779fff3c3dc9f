WITH kinds(event_type, path, level, verb) AS (
  VALUES ('view', '', 'INFO', 'served'), ('click', 'product', 'DEBUG', 'served'),
         ('purchase', 'purchase', 'INFO', 'served'), ('signup', 'users', 'WARNING', 'served'),
         ('error', 'api/data', NULL, 'failed')
)
SELECT e.event_id,
       strftime(date_trunc('second', e.ts) + to_seconds(e.event_id % 7), '%Y-%m-%d %H:%M:%S')
       || ' [' || coalesce(k.level, CASE WHEN e.event_id % 2 = 0 THEN 'ERROR' ELSE 'CRITICAL' END) || '] '
       || CASE WHEN k.path = '' THEN 'index' ELSE k.path END || ': ' || k.verb || ' /' || k.path
       || CASE WHEN e.event_id % 97 = 0 THEN ' see INFO page' ELSE '' END
       || ' ' || CASE WHEN e.event_type = 'click' THEN CAST(e.event_id % 1000 AS VARCHAR) ELSE '' END AS line
FROM events e
JOIN kinds k ON e.event_type = k.event_type
WHERE e.ts IS NOT NULL AND e.user_id IS NOT NULL AND e.event_id % 50 <> 0
