SELECT coalesce(CASE WHEN u.user_type = 'registered' THEN u.traffic_source END, '(unknown)') AS channel,
       count(DISTINCT o.user_id) AS buyers, count(*) AS orders, sum(o.order_total_sale) AS revenue
FROM fct_orders o LEFT JOIN dim_users u ON o.user_id = u.user_id
GROUP BY 1
