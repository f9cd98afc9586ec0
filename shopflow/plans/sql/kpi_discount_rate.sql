SELECT p.category, sum(f.sale_price) AS sales, sum(p.retail_price) AS list_value,
       CASE WHEN sum(p.retail_price) <> 0 THEN 1 - sum(f.sale_price) / sum(p.retail_price) END AS discount_rate
FROM fct_order_items f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.order_item_id IS NOT NULL AND f.sale_price IS NOT NULL
GROUP BY p.category
