SELECT user_id, count(*) AS orders, sum(order_total_sale) AS revenue, sum(order_gross_profit) AS gross_profit,
       min(created_date_key) AS first_order_date_key, max(created_date_key) AS last_order_date_key
FROM fct_orders WHERE user_id IS NOT NULL GROUP BY user_id
