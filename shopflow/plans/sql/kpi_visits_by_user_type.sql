SELECT started_date_key, user_type, count(DISTINCT session_id) AS sessions, sum(page_view_count)::BIGINT AS page_views,
       count(DISTINCT session_id) FILTER (WHERE has_purchase) AS purchase_sessions,
       count(DISTINCT session_id) FILTER (WHERE has_purchase) / count(DISTINCT session_id) AS purchase_rate,
       CASE WHEN user_type <> 'unknown' THEN count(DISTINCT user_id) END AS active_users
FROM fct_sessions JOIN dim_users USING (user_id) GROUP BY started_date_key, user_type
