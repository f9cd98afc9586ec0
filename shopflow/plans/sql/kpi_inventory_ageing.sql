SELECT i.product_distribution_center_id, p.category, count(*) AS unsold_units,
       sum(i.inventory_item_cost) AS unsold_cost, avg(i.days_in_stock) AS avg_days_in_stock
FROM fct_inventory_items i LEFT JOIN dim_products p ON i.product_id = p.product_id
WHERE NOT i.is_sold GROUP BY ALL
