WITH u AS (SELECT * FROM stg_inventory_items WHERE inventory_item_cost IS NOT NULL),
y AS (SELECT DISTINCT year(created_at) AS year FROM u UNION SELECT DISTINCT year(sold_at) FROM u WHERE sold_at IS NOT NULL),
b AS (SELECT year, make_timestamp(year, 1, 1, 0, 0, 0) AS b, make_timestamp(year + 1, 1, 1, 0, 0, 0) AS e FROM y),
s AS (
  SELECT b.year,
         coalesce((SELECT sum(inventory_item_cost) FROM u WHERE sold_at >= b.b AND sold_at < b.e), 0.0) AS cogs,
         coalesce((SELECT sum(inventory_item_cost) FROM u WHERE created_at < b.b AND (sold_at IS NULL OR sold_at >= b.b)), 0.0) AS opening_stock_cost,
         coalesce((SELECT sum(inventory_item_cost) FROM u WHERE created_at < b.e AND (sold_at IS NULL OR sold_at >= b.e)), 0.0) AS closing_stock_cost
  FROM b
)
SELECT CAST(year AS INTEGER) AS year, cogs, opening_stock_cost, closing_stock_cost,
       CASE WHEN (opening_stock_cost + closing_stock_cost) / 2 <> 0
            THEN cogs / ((opening_stock_cost + closing_stock_cost) / 2) END AS turnover
FROM s
