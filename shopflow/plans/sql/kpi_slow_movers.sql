SELECT CAST(row_number() OVER (ORDER BY sold_share, units DESC, product_id) AS INTEGER) AS rank,
       product_id, units, sold_units, sold_share
FROM (SELECT product_id, count(*) AS units, count(*) FILTER (WHERE is_sold) AS sold_units,
             count(*) FILTER (WHERE is_sold) / count(*) AS sold_share
      FROM fct_inventory_items GROUP BY product_id)
ORDER BY rank LIMIT 10
