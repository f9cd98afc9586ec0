WITH accounts AS (
  SELECT id AS user_id,
         first_value(id) OVER (PARTITION BY coalesce(nullif(lower(trim(email, ' ')), ''), 'account ' || id)
                               ORDER BY created_at DESC NULLS LAST, id DESC) AS customer_id
  FROM shop_users
), everyone AS (
  SELECT * FROM accounts
  UNION ALL
  SELECT user_id, user_id FROM (SELECT user_id FROM fct_orders UNION SELECT user_id FROM fct_sessions)
  WHERE user_id <> -1 AND user_id NOT IN (SELECT user_id FROM accounts)
)
SELECT c.customer_id,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = c.customer_id) AS accounts,
       coalesce(o.orders, 0) AS orders, coalesce(o.revenue, 0) AS revenue, o.last_order_date_key,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.purchase_sessions, 0) AS purchase_sessions, s.last_visit_date_key
FROM (SELECT DISTINCT customer_id FROM everyone) c
LEFT JOIN (
  SELECT customer_id, count(*) AS orders, sum(order_total_sale) AS revenue, max(created_date_key) AS last_order_date_key
  FROM fct_orders JOIN everyone USING (user_id) GROUP BY customer_id
) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id, count(DISTINCT session_id) AS sessions,
         count(DISTINCT session_id) FILTER (WHERE has_purchase) AS purchase_sessions, max(started_date_key) AS last_visit_date_key
  FROM fct_sessions JOIN everyone USING (user_id) GROUP BY customer_id
) s USING (customer_id)
