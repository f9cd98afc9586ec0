WITH lines AS (SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE order_item_id IS NOT NULL),
bought AS (SELECT product_id, count(*) AS n FROM lines GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN bought x ON x.product_id = a.product_id JOIN bought y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
