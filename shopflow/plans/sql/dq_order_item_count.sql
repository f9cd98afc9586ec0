SELECT o.order_id, o.num_of_item AS num_of_item_in_orders, coalesce(c.n, 0) AS actual_items
FROM (SELECT DISTINCT order_id, num_of_item FROM fct_orders) o
LEFT JOIN (SELECT order_id, count(*) AS n FROM fct_order_items WHERE order_item_id IS NOT NULL GROUP BY order_id) c
  ON o.order_id = c.order_id
WHERE NOT (o.num_of_item = coalesce(c.n, 0))
