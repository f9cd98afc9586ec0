WITH o AS (
  SELECT user_id, printf('%04d-%02d', created_date_key // 10000, created_date_key // 100 % 100) AS ym, order_total_sale
  FROM fct_orders WHERE user_id IS NOT NULL AND created_date_key IS NOT NULL
), f AS (SELECT user_id, min(ym) AS first_ym FROM o GROUP BY user_id)
SELECT o.ym AS year_month,
       count(DISTINCT o.user_id) FILTER (WHERE o.ym = f.first_ym) AS new_buyers,
       count(DISTINCT o.user_id) FILTER (WHERE o.ym > f.first_ym) AS repeat_buyers,
       coalesce(sum(o.order_total_sale) FILTER (WHERE o.ym = f.first_ym), 0.0) AS new_revenue,
       coalesce(sum(o.order_total_sale) FILTER (WHERE o.ym > f.first_ym), 0.0) AS repeat_revenue
FROM o JOIN f USING (user_id) GROUP BY o.ym
