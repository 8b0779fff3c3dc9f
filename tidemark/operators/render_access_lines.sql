WITH kinds(event_type, method, path, code) AS (
  VALUES ('view', 'GET', '', 200), ('click', 'GET', 'product', 200), ('purchase', 'POST', 'purchase', 201),
         ('signup', 'PUT', 'users', 200), ('error', 'GET', 'api/data', 503)
)
SELECT e.event_id,
       '10.0.0.' || CAST(e.user_id % 250 AS VARCHAR) || ' - '
       || CASE WHEN e.user_id % 16 = 0 THEN '-' ELSE 'user' || CAST(e.user_id AS VARCHAR) END
       || ' [' || strftime(date_trunc('second', e.ts) + INTERVAL 1 HOUR, '%d/%b/%Y:%H:%M:%S') || ' +01:00] "'
       || k.method || ' /' || k.path
       || CASE WHEN e.event_type = 'click' THEN '?' || CAST(e.event_id % 1000 AS VARCHAR) ELSE '' END
       || ' HTTP/1.1" ' || CAST(k.code AS VARCHAR) || ' 512'
       || CASE e.event_id % 3 WHEN 0 THEN '' WHEN 1 THEN ' "-" "agent/1.0"'
               ELSE ' "http://example.org/" "agent/1.0"' END AS line
FROM events e
JOIN kinds k ON e.event_type = k.event_type
WHERE e.ts IS NOT NULL AND e.user_id IS NOT NULL
