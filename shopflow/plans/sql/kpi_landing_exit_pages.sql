SELECT event_type, split_part(uri, '?', 1) AS page,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE is_landing) AS landings,
       count(DISTINCT session_id) FILTER (WHERE is_exit) AS exits,
       count(DISTINCT session_id) FILTER (WHERE is_landing AND is_exit) AS bounces,
       exits / sessions AS exit_rate,
       bounces / nullif(landings, 0) AS bounce_rate
FROM fct_pageviews GROUP BY ALL
