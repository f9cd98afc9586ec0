SELECT user_id, printf('%04d-%02d', created_date_key // 10000, created_date_key // 100 % 100) AS year_month,
       count(*) AS orders, sum(order_total_sale) AS revenue, sum(order_gross_profit) AS gross_profit
FROM fct_orders WHERE user_id IS NOT NULL AND created_date_key IS NOT NULL GROUP BY ALL
