WITH keys AS (
  SELECT created_date_key AS k FROM fct_orders
  UNION ALL SELECT unnest([created_date_key, shipped_date_key, delivered_date_key]) FROM fct_order_items
  UNION ALL SELECT unnest([created_date_key, sold_date_key]) FROM fct_inventory_items
  UNION ALL SELECT created_date_key FROM fct_pageviews
  UNION ALL SELECT started_date_key FROM fct_sessions
  UNION ALL SELECT reached_date_key FROM fct_purchase_funnels
), days AS (
  SELECT unnest(generate_series(strptime(min(k)::VARCHAR, '%Y%m%d'), strptime(max(k)::VARCHAR, '%Y%m%d'), INTERVAL 1 DAY))::DATE AS date FROM keys
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       strftime(date, '%G-W%V') AS iso_year_week, strftime(date, '%Y-%m') AS year_month, dayname(date) AS day_of_week_en,
       ['月', '火', '水', '木', '金', '土', '日'][isodow(date)] AS day_of_week_ja, isodow(date) > 5 AS is_weekend
FROM days
