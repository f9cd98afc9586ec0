WITH rows AS (
  SELECT 'fct_orders' AS fact, user_id FROM fct_orders
  UNION ALL SELECT 'fct_order_items', user_id FROM fct_order_items
  UNION ALL SELECT 'fct_pageviews', user_id FROM fct_pageviews
  UNION ALL SELECT 'fct_sessions', user_id FROM fct_sessions
  UNION ALL SELECT 'fct_purchase_funnels', user_id FROM fct_purchase_funnels
), typed AS (
  SELECT r.fact, coalesce(u.user_type, '(missing)') AS user_type FROM rows r LEFT JOIN dim_users u ON r.user_id = u.user_id
)
SELECT fact, user_type, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY fact) AS row_share
FROM typed GROUP BY fact, user_type
