WITH events AS (
  SELECT CASE topic WHEN 'prod-requests' THEN 'requests' ELSE 'responses' END AS stream,
         epoch_us("timestamp") AS us
  FROM broker_records
  WHERE topic IN ('prod-requests', 'prod-responses')
    AND NOT (topic = 'prod-responses' AND (value IS NULL
         OR contains(CAST(value AS VARCHAR), 'DEBUG')
         OR contains(CAST(value AS VARCHAR), 'INFO')
         OR contains(CAST(value AS VARCHAR), 'WARNING')))
),
presets(preset, step, lookback) AS (
  VALUES ('1h', 60000000, 3600000000), ('1d', 3600000000, 86400000000),
         ('7d', 86400000000, 604800000000), ('1m', 86400000000, 2592000000000)
),
req AS (
  SELECT r.request_id, epoch_us(r.requested_at) AS as_of, p.step, p.lookback
  FROM report_requests r
  JOIN presets p ON r.preset = p.preset
),
kept AS (
  SELECT q.request_id, q.step, q.as_of, q.lookback, e.stream,
         (e.us - e.us % 60000000 + 60000000) AS m
  FROM req q
  JOIN events e ON e.us > q.as_of - 2592000000000
),
buckets AS (
  SELECT request_id, step, as_of, lookback, m - m % step AS b,
         count(*) FILTER (WHERE stream = 'requests') AS requests,
         count(*) FILTER (WHERE stream = 'responses') AS responses
  FROM kept
  GROUP BY ALL
),
extent AS (
  SELECT request_id, step, as_of, lookback, min(b) AS lo, max(b) AS hi
  FROM buckets
  GROUP BY ALL
),
grid AS (
  SELECT request_id, as_of, lookback, unnest(generate_series(lo, hi, step)) AS b
  FROM extent
)
SELECT g.request_id, make_timestamp(g.b) AS range_end,
       CAST(coalesce(c.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(c.responses, 0) AS BIGINT) AS responses
FROM grid g
LEFT JOIN buckets c ON c.request_id = g.request_id AND c.b = g.b
WHERE g.b >= g.as_of - g.lookback
