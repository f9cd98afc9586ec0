SELECT printf('%04d-%02d', created_date_key // 10000, created_date_key // 100 % 100) AS year_month,
       count(*) AS orders, sum(order_total_sale) AS revenue, sum(order_total_sale) / count(*) AS aov
FROM fct_orders GROUP BY ALL
