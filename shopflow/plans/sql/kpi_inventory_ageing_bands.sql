SELECT product_distribution_center_id,
       CASE WHEN days_in_stock <= 30 THEN '0-30' WHEN days_in_stock <= 90 THEN '31-90'
            WHEN days_in_stock <= 180 THEN '91-180' ELSE 'over 180' END AS age_band,
       count(*) AS unsold_units, sum(inventory_item_cost) AS unsold_cost
FROM fct_inventory_items WHERE NOT is_sold GROUP BY ALL
