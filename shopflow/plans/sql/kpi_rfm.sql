WITH ref AS (SELECT max(CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS d FROM fct_orders),
u AS (
  SELECT user_id,
         CAST((SELECT d FROM ref) - max(CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(order_total_sale) AS monetary
  FROM fct_orders WHERE user_id IS NOT NULL GROUP BY user_id
), q AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM u
)
SELECT user_id, recency_days, frequency, monetary,
       CASE WHEN recency_days IS NOT NULL THEN CAST(5 - len(list_filter(q.r, lambda x: x < recency_days)) AS INTEGER) END AS r_score,
       CAST(1 + len(list_filter(q.f, lambda x: x < frequency)) AS INTEGER) AS f_score,
       CAST(1 + len(list_filter(q.m, lambda x: x < monetary)) AS INTEGER) AS m_score
FROM u, q
