SELECT 'stg_users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_users' AS model, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'product_cost' AS column_name, count(*) FILTER (WHERE product_cost IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'retail_price' AS column_name, count(*) FILTER (WHERE retail_price IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'sku' AS column_name, count(*) FILTER (WHERE sku IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_products' AS model, 'distribution_center_id' AS column_name, count(*) FILTER (WHERE distribution_center_id IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS model, 'num_of_item' AS column_name, count(*) FILTER (WHERE num_of_item IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS model, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_distribution_centers' AS model, 'product_distribution_center_id' AS column_name, count(*) FILTER (WHERE product_distribution_center_id IS NULL) AS failures FROM stg_distribution_centers
UNION ALL
SELECT 'stg_distribution_centers' AS model, 'product_distribution_center_name' AS column_name, count(*) FILTER (WHERE product_distribution_center_name IS NULL) AS failures FROM stg_distribution_centers
UNION ALL
SELECT 'stg_events' AS model, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'sequence_number' AS column_name, count(*) FILTER (WHERE sequence_number IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS failures FROM stg_events
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'inventory_item_id' AS column_name, count(*) FILTER (WHERE inventory_item_id IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'sale_price' AS column_name, count(*) FILTER (WHERE sale_price IS NULL) AS failures FROM stg_order_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'inventory_item_id' AS column_name, count(*) FILTER (WHERE inventory_item_id IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'inventory_item_cost' AS column_name, count(*) FILTER (WHERE inventory_item_cost IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_retail_price' AS column_name, count(*) FILTER (WHERE product_retail_price IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_department' AS column_name, count(*) FILTER (WHERE product_department IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_sku' AS column_name, count(*) FILTER (WHERE product_sku IS NULL) AS failures FROM stg_inventory_items
UNION ALL
SELECT 'stg_inventory_items' AS model, 'product_distribution_center_id' AS column_name, count(*) FILTER (WHERE product_distribution_center_id IS NULL) AS failures FROM stg_inventory_items
