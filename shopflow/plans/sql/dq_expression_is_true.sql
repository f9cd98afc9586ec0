SELECT 'fct_orders' AS model, 'orders_cancel_flag' AS check_name, count(*) FILTER (WHERE NOT (is_cancelled = (status = 'Cancelled'))) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'orders_return_flag' AS check_name, count(*) FILTER (WHERE NOT (is_returned = (status = 'Returned'))) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'orders_min_items' AS check_name, count(*) FILTER (WHERE NOT (num_of_item >= 1)) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_order_items' AS model, 'items_profit' AS check_name, count(*) FILTER (WHERE NOT (gross_profit = sale_price - inventory_item_cost)) AS failures FROM fct_order_items
UNION ALL
SELECT 'fct_inventory_items' AS model, 'stock_age' AS check_name, count(*) FILTER (WHERE NOT (days_in_stock >= 0)) AS failures FROM fct_inventory_items
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'funnel_no_final_drop' AS check_name, count(*) FILTER (WHERE NOT (not (step_no = 5 and dropped_here))) AS failures FROM fct_purchase_funnels
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'funnel_step_name' AS check_name, count(*) FILTER (WHERE NOT (step_no = CASE step_name WHEN 'home' THEN 1 WHEN 'department' THEN 2 WHEN 'product' THEN 3 WHEN 'cart' THEN 4 WHEN 'purchase' THEN 5 END)) AS failures FROM fct_purchase_funnels
