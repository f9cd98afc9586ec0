WITH placed AS (
  SELECT o.*, coalesce(u.traffic_source, '(unknown)') AS channel, (created_date_key // 10000) || '-' || lpad((created_date_key // 100 % 100)::VARCHAR, 2, '0') AS year_month
  FROM fct_orders o LEFT JOIN (FROM dim_users WHERE user_type = 'registered') u USING (user_id) WHERE created_date_key IS NOT NULL
), spent AS (
  SELECT coalesce(traffic_source, '(unknown)') AS channel, strftime(spent_at, '%Y-%m') AS year_month, coalesce(sum(amount), 0) AS spend FROM marketing_spend GROUP BY ALL
), bought AS (
  SELECT channel, year_month, sum(order_total_sale) AS revenue FROM placed GROUP BY ALL
), buyers AS (
  SELECT channel, year_month, count(*) AS new_buyers FROM (SELECT user_id, channel, min(year_month) AS year_month FROM placed WHERE user_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT channel, year_month, coalesce(spend, 0) AS spend, coalesce(new_buyers, 0) AS new_buyers, spend / nullif(new_buyers, 0) AS cost_per_new_buyer, coalesce(revenue, 0) AS revenue
FROM (SELECT channel, year_month, coalesce(s.spend, 0) AS spend, new_buyers, revenue
      FROM spent s FULL JOIN bought USING (channel, year_month) LEFT JOIN buyers USING (channel, year_month))
