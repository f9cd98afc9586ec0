WITH judged AS (
  SELECT *, order_id IS NULL AS no_id, order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 AS again,
         status NOT IN ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned') AS odd_status
  FROM shop_orders
), accepted AS (
  SELECT order_id FROM judged
  WHERE NOT no_id AND NOT again AND user_id IS NOT NULL AND created_at IS NOT NULL AND NOT odd_status AND num_of_item >= 1
)
SELECT 'shop_orders' AS source, order_id AS row_id, 'missing_order_id' AS reason FROM judged WHERE no_id
UNION ALL SELECT 'shop_orders', order_id, 'repeated_order_id' FROM judged WHERE again
UNION ALL SELECT 'shop_orders', order_id, 'missing_user' FROM judged WHERE user_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'missing_time' FROM judged WHERE created_at IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'bad_status' FROM judged WHERE odd_status
UNION ALL SELECT 'shop_orders', order_id, 'bad_item_count' FROM judged WHERE num_of_item < 1
UNION ALL SELECT 'order_items', id, 'no_valid_order' FROM order_items l WHERE NOT EXISTS (FROM accepted a WHERE a.order_id = l.order_id)
UNION ALL SELECT 'order_items', id, 'unknown_unit' FROM order_items l WHERE NOT EXISTS (FROM inventory_items u WHERE u.id = l.inventory_item_id)
UNION ALL SELECT 'order_items', id, 'unknown_product' FROM order_items l WHERE NOT EXISTS (FROM products p WHERE p.id = l.product_id)
UNION ALL SELECT 'order_items', id, 'missing_price' FROM order_items WHERE sale_price IS NULL
