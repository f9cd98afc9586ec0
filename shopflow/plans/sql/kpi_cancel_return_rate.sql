SELECT printf('%04d-%02d', created_date_key // 10000, created_date_key // 100 % 100) AS year_month,
       count(*) AS orders, count(*) FILTER (WHERE is_cancelled) AS cancelled, count(*) FILTER (WHERE is_returned) AS returned,
       count(*) FILTER (WHERE is_cancelled) / count(*) AS cancel_rate, count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
FROM fct_orders GROUP BY 1
