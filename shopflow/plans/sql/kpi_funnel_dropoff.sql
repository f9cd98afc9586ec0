SELECT CAST(step_no AS INTEGER) AS step_no, step_name, count(DISTINCT session_id) AS sessions_reached,
       count(DISTINCT session_id) FILTER (WHERE dropped_here) AS sessions_dropped,
       count(DISTINCT session_id) FILTER (WHERE dropped_here) / count(DISTINCT session_id) AS drop_rate
FROM fct_purchase_funnels GROUP BY ALL
