WITH visits AS (
  SELECT user_id, session_id, started_at, has_purchase, coalesce(traffic_source, '(unknown)') AS channel
  FROM fct_sessions WHERE user_id <> -1
),
paths AS (
  SELECT v.channel,
         row_number() OVER (PARTITION BY p.user_id, p.session_id ORDER BY v.started_at, v.session_id) AS place,
         count(*) OVER (PARTITION BY p.user_id, p.session_id) AS length
  FROM visits p
  JOIN visits v ON v.user_id = p.user_id AND v.started_at >= p.started_at - INTERVAL 720 HOUR
    AND (v.started_at < p.started_at OR (v.started_at = p.started_at AND v.session_id <= p.session_id))
  WHERE p.has_purchase
)
SELECT channel, count(*) FILTER (WHERE place = 1) AS first_visit, count(*) FILTER (WHERE place = length) AS last_visit,
       sum(1.0 / length)::DOUBLE AS shared
FROM paths GROUP BY channel
