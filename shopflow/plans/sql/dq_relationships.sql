SELECT 'dim_products' AS model, 'distribution_center_id' AS column_name, 'dim_distribution_centers' AS parent, count(*) FILTER (WHERE distribution_center_id IS NOT NULL AND distribution_center_id NOT IN (SELECT product_distribution_center_id FROM dim_distribution_centers WHERE product_distribution_center_id IS NOT NULL)) AS failures FROM dim_products
UNION ALL
SELECT 'fct_orders' AS model, 'user_id' AS column_name, 'dim_users' AS parent, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'created_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE created_date_key IS NOT NULL AND created_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_order_items' AS model, 'user_id' AS column_name, 'dim_users' AS parent, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'product_id' AS column_name, 'dim_products' AS parent, count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'product_distribution_center_id' AS column_name, 'dim_distribution_centers' AS parent, count(*) FILTER (WHERE product_distribution_center_id IS NOT NULL AND product_distribution_center_id NOT IN (SELECT product_distribution_center_id FROM dim_distribution_centers WHERE product_distribution_center_id IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'created_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE created_date_key IS NOT NULL AND created_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'shipped_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE shipped_date_key IS NOT NULL AND shipped_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_order_items' AS model, 'delivered_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE delivered_date_key IS NOT NULL AND delivered_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_sessions' AS model, 'user_id' AS column_name, 'dim_users' AS parent, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)) AS failures FROM fct_sessions
UNION ALL
SELECT 'fct_sessions' AS model, 'started_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE started_date_key IS NOT NULL AND started_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_sessions
UNION ALL
SELECT 'fct_inventory_items' AS model, 'product_id' AS column_name, 'dim_products' AS parent, count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS failures FROM fct_inventory_items
UNION ALL
SELECT 'fct_inventory_items' AS model, 'product_distribution_center_id' AS column_name, 'dim_distribution_centers' AS parent, count(*) FILTER (WHERE product_distribution_center_id IS NOT NULL AND product_distribution_center_id NOT IN (SELECT product_distribution_center_id FROM dim_distribution_centers WHERE product_distribution_center_id IS NOT NULL)) AS failures FROM fct_inventory_items
UNION ALL
SELECT 'fct_inventory_items' AS model, 'created_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE created_date_key IS NOT NULL AND created_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_inventory_items
UNION ALL
SELECT 'fct_inventory_items' AS model, 'sold_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE sold_date_key IS NOT NULL AND sold_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_inventory_items
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'user_id' AS column_name, 'dim_users' AS parent, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)) AS failures FROM fct_purchase_funnels
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'reached_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE reached_date_key IS NOT NULL AND reached_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_purchase_funnels
UNION ALL
SELECT 'fct_pageviews' AS model, 'user_id' AS column_name, 'dim_users' AS parent, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)) AS failures FROM fct_pageviews
UNION ALL
SELECT 'fct_pageviews' AS model, 'created_date_key' AS column_name, 'dim_date' AS parent, count(*) FILTER (WHERE created_date_key IS NOT NULL AND created_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures FROM fct_pageviews
