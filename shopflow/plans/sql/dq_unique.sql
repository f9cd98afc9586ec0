SELECT 'stg_users' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_users' AS model, 'email' AS column_name, CAST(email AS VARCHAR) AS value, count(*) AS occurrences FROM stg_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_distribution_centers' AS model, 'product_distribution_center_id' AS column_name, CAST(product_distribution_center_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_distribution_centers WHERE product_distribution_center_id IS NOT NULL GROUP BY product_distribution_center_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_events' AS model, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS column_name, CAST(order_item_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_inventory_items' AS model, 'inventory_item_id' AS column_name, CAST(inventory_item_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_inventory_items WHERE inventory_item_id IS NOT NULL GROUP BY inventory_item_id HAVING count(*) > 1
UNION ALL
SELECT 'int_events_uri_parsed' AS model, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_events_uri_parsed WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'int_users_inferred_in_events' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_users_inferred_in_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'int_users_inferred_in_orders' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_users_inferred_in_orders WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_users' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_distribution_centers' AS model, 'product_distribution_center_id' AS column_name, CAST(product_distribution_center_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_distribution_centers WHERE product_distribution_center_id IS NOT NULL GROUP BY product_distribution_center_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_order_items' AS model, 'order_item_id' AS column_name, CAST(order_item_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_sessions' AS model, 'session_id' AS column_name, CAST(session_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_inventory_items' AS model, 'inventory_item_id' AS column_name, CAST(inventory_item_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_inventory_items WHERE inventory_item_id IS NOT NULL GROUP BY inventory_item_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_pageviews' AS model, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_pageviews WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
