WITH o AS (
  SELECT DISTINCT user_id, (created_date_key // 10000) * 12 + (created_date_key // 100 % 100) - 1 AS m
  FROM fct_orders WHERE user_id IS NOT NULL AND created_date_key IS NOT NULL
), c AS (SELECT user_id, min(m) AS cm FROM o GROUP BY user_id),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
b AS (SELECT c.cm, o.m - c.cm AS months_since, count(DISTINCT o.user_id) AS buyers FROM o JOIN c USING (user_id) GROUP BY ALL)
SELECT printf('%04d-%02d', b.cm // 12, b.cm % 12 + 1) AS cohort_month, CAST(months_since AS INTEGER) AS months_since,
       s.cohort_size, b.buyers, b.buyers / s.cohort_size AS retention
FROM b JOIN s USING (cm)
