WITH l AS (
  SELECT f.sale_price, f.inventory_item_cost, p.department, p.category, p.brand
  FROM fct_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.gross_profit IS NOT NULL
), g AS (
  SELECT CASE grouping(department, category, brand) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
         department, category, brand, sum(sale_price) AS revenue, sum(inventory_item_cost) AS cost
  FROM l GROUP BY ROLLUP (department, category, brand)
)
SELECT level, department, category, brand, revenue, cost, revenue - cost AS gross_profit,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin
FROM g
