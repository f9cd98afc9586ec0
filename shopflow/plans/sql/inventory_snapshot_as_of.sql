SELECT inventory_item_id, product_id, product_distribution_center_id,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
       inventory_item_cost,
       CAST(strftime(eff_sold, '%Y%m%d') AS INTEGER) AS sold_date_key,
       CAST(CAST(coalesce(eff_sold, TIMESTAMP '2023-01-01 00:00:00') AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days_in_stock,
       eff_sold IS NOT NULL AS is_sold
FROM (SELECT *, CASE WHEN sold_at <= TIMESTAMP '2023-01-01 00:00:00' THEN sold_at END AS eff_sold
      FROM stg_inventory_items WHERE created_at <= TIMESTAMP '2023-01-01 00:00:00')
