WITH v AS (
  SELECT TRY_CAST(viewed_product_id AS BIGINT) AS product_id, count(*) AS views
  FROM fct_pageviews WHERE event_type = 'product' AND viewed_product_id <> '' GROUP BY 1
), t AS (
  SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views FROM v
  ORDER BY rank LIMIT 10
)
SELECT t.rank, t.product_id, t.views, p.category, p.brand FROM t LEFT JOIN dim_products p USING (product_id)
