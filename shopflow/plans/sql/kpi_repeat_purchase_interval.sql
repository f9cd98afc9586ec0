WITH placed AS (
  SELECT user_id, strptime(created_date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM fct_orders WHERE user_id IS NOT NULL AND created_date_key IS NOT NULL
), gaps AS (
  SELECT user_id, strftime(min(day) OVER (PARTITION BY user_id), '%Y-%m') AS cohort_month,
         day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap
  FROM placed
)
SELECT cohort_month, count(DISTINCT user_id) AS customers, count(DISTINCT user_id) FILTER (WHERE gap IS NOT NULL) AS repeat_customers,
       count(gap) AS intervals, median(gap)::DOUBLE AS median_days
FROM gaps GROUP BY cohort_month
