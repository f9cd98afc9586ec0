SELECT strftime(CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m') AS period,
       sum(sale_price) AS gmv, count(*) AS lines
FROM fct_order_items WHERE order_item_id IS NOT NULL GROUP BY ALL
