WITH v AS (
  SELECT p.category, count(*) AS n
  FROM fct_pageviews f LEFT JOIN dim_products p ON TRY_CAST(f.viewed_product_id AS BIGINT) = p.product_id
  WHERE f.event_type = 'product' AND f.viewed_product_id <> '' GROUP BY p.category
), s AS (
  SELECT p.category, count(*) AS n
  FROM fct_order_items f LEFT JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.order_item_id IS NOT NULL GROUP BY p.category
)
SELECT coalesce(v.category, s.category) AS category, coalesce(v.n, 0) AS product_views, coalesce(s.n, 0) AS units_sold,
       CASE WHEN coalesce(v.n, 0) > 0 THEN 100.0 * coalesce(s.n, 0) / v.n END AS units_per_100_views
FROM v FULL JOIN s ON v.category IS NOT DISTINCT FROM s.category
