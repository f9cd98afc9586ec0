SELECT coalesce(traffic_source, '(unknown)') AS channel, count(*) AS sessions, sum(page_view_count) AS page_views,
       count(*) FILTER (WHERE has_purchase) AS purchase_sessions, count(*) FILTER (WHERE has_purchase) / count(*) AS purchase_rate,
       count(*) FILTER (WHERE page_view_count = 1) AS bounce_sessions, count(*) FILTER (WHERE page_view_count = 1) / count(*) AS bounce_rate
FROM fct_sessions GROUP BY 1
