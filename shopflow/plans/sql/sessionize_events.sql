WITH keyed AS (
  SELECT event_id, created_at,
         CASE WHEN user_id IS NOT NULL THEN 'u:' || CAST(user_id AS VARCHAR)
              ELSE 'a:' || coalesce(ip_address, '') || '|' || coalesce(browser_name, '') END AS visitor_key
  FROM stg_events
), gaps AS (
  SELECT *, lag(created_at) OVER (PARTITION BY visitor_key ORDER BY created_at) AS prev FROM keyed
), starts AS (
  SELECT *, CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM gaps
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY visitor_key ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS n FROM starts
)
SELECT event_id, visitor_key, CAST(max(n) OVER (PARTITION BY visitor_key, created_at) AS INTEGER) AS session_no,
       max(CASE WHEN opens = 1 THEN created_at END) OVER (PARTITION BY visitor_key ORDER BY created_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
FROM numbered
