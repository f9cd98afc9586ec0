WITH w AS (SELECT started_date_key AS date_key, count(*) AS n FROM fct_sessions
           WHERE has_purchase AND started_date_key IS NOT NULL GROUP BY 1),
o AS (SELECT created_date_key AS date_key, count(*) AS n FROM fct_orders WHERE created_date_key IS NOT NULL GROUP BY 1)
SELECT coalesce(w.date_key, o.date_key) AS date_key, coalesce(w.n, 0) AS purchase_sessions, coalesce(o.n, 0) AS orders
FROM w FULL JOIN o ON w.date_key = o.date_key
