SELECT 'dim_date' AS mart, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'dim_users' AS mart, count(*) AS row_count FROM dim_users
UNION ALL
SELECT 'dim_products' AS mart, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'dim_distribution_centers' AS mart, count(*) AS row_count FROM dim_distribution_centers
UNION ALL
SELECT 'fct_orders' AS mart, count(*) AS row_count FROM fct_orders
UNION ALL
SELECT 'fct_order_items' AS mart, count(*) AS row_count FROM fct_order_items
UNION ALL
SELECT 'fct_inventory_items' AS mart, count(*) AS row_count FROM fct_inventory_items
UNION ALL
SELECT 'fct_pageviews' AS mart, count(*) AS row_count FROM fct_pageviews
UNION ALL
SELECT 'fct_sessions' AS mart, count(*) AS row_count FROM fct_sessions
UNION ALL
SELECT 'fct_purchase_funnels' AS mart, count(*) AS row_count FROM fct_purchase_funnels
