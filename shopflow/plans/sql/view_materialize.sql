SELECT 'stg_users' AS view_name, count(*) AS row_count FROM stg_users
UNION ALL
SELECT 'stg_orders' AS view_name, count(*) AS row_count FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS view_name, count(*) AS row_count FROM stg_order_items
UNION ALL
SELECT 'stg_products' AS view_name, count(*) AS row_count FROM stg_products
UNION ALL
SELECT 'stg_inventory_items' AS view_name, count(*) AS row_count FROM stg_inventory_items
UNION ALL
SELECT 'stg_events' AS view_name, count(*) AS row_count FROM stg_events
UNION ALL
SELECT 'stg_distribution_centers' AS view_name, count(*) AS row_count FROM stg_distribution_centers
UNION ALL
SELECT 'int_events_uri_parsed' AS view_name, count(*) AS row_count FROM int_events_uri_parsed
