WITH lines AS (SELECT * FROM fct_order_items WHERE order_item_id IS NOT NULL),
named AS (
  SELECT 'country' AS dimension, coalesce(u.country, '(unknown)') AS member, l.* FROM lines l LEFT JOIN dim_users u USING (user_id)
  UNION ALL
  SELECT 'category', coalesce(p.category, '(unknown)'), l.* FROM lines l LEFT JOIN dim_products p USING (product_id)
  UNION ALL
  SELECT 'center', coalesce(c.product_distribution_center_name, '(unknown)'), l.* FROM lines l LEFT JOIN dim_distribution_centers c USING (product_distribution_center_id)
), days AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM (SELECT unnest(generate_series(strptime(min(created_date_key)::VARCHAR, '%Y%m%d'), strptime(max(created_date_key)::VARCHAR, '%Y%m%d'), INTERVAL 1 DAY)) AS d FROM lines)
)
SELECT m.dimension, m.member, d.date_key, coalesce(sum(n.sale_price), 0.0) AS gmv, count(n.order_item_id) AS lines
FROM (SELECT DISTINCT dimension, member FROM named) m CROSS JOIN days d
LEFT JOIN named n ON n.dimension = m.dimension AND n.member = m.member AND n.created_date_key = d.date_key
GROUP BY ALL
