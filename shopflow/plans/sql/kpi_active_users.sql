WITH a AS (SELECT DISTINCT CAST(created_at AS DATE) AS d, user_id FROM int_events_uri_parsed WHERE user_id <> -1)
SELECT 'day' AS grain, strftime(d, '%Y-%m-%d') AS period, count(DISTINCT user_id) AS active_users FROM a GROUP BY 2
UNION ALL
SELECT 'week', strftime(d, '%G-W%V'), count(DISTINCT user_id) FROM a GROUP BY 2
UNION ALL
SELECT 'month', strftime(d, '%Y-%m'), count(DISTINCT user_id) FROM a GROUP BY 2
