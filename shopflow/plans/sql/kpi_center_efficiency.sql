SELECT f.product_distribution_center_id, d.product_distribution_center_name, count(*) AS lines,
       count(f.shipped_date_key) AS shipped_lines, count(f.shipped_date_key) / count(*) AS shipped_share,
       avg(f.ship_lead_days) AS avg_ship_lead_days
FROM fct_order_items f LEFT JOIN dim_distribution_centers d USING (product_distribution_center_id)
WHERE f.product_distribution_center_id IS NOT NULL GROUP BY ALL
