SELECT CAST(row_number() OVER (ORDER BY units DESC, revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, units, revenue
FROM (SELECT product_id, count(*) AS units, sum(sale_price) AS revenue
      FROM fct_order_items WHERE order_item_id IS NOT NULL GROUP BY product_id)
ORDER BY rank LIMIT 10
