WITH units AS (
  SELECT product_id, created_at, sold_at FROM stg_inventory_items WHERE sold_at IS NULL OR sold_at > created_at
),
emptied AS (
  SELECT DISTINCT product_id, sold_at AS started_at
  FROM units last_one
  WHERE sold_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM units u
    WHERE u.product_id = last_one.product_id AND u.created_at <= last_one.sold_at
      AND (u.sold_at IS NULL OR u.sold_at > last_one.sold_at))
),
periods AS (
  SELECT e.product_id, e.started_at, min(u.created_at) AS ended_at
  FROM emptied e LEFT JOIN units u ON u.product_id = e.product_id AND u.created_at > e.started_at
  GROUP BY ALL
)
SELECT p.product_id, p.started_at, p.ended_at, count(v.event_id) AS missed_views
FROM periods p
LEFT JOIN fct_pageviews v
  ON v.event_type = 'product' AND TRY_CAST(v.viewed_product_id AS BIGINT) = p.product_id
  AND v.created_at >= p.started_at AND (p.ended_at IS NULL OR v.created_at < p.ended_at)
GROUP BY ALL
