SELECT 'fct_sessions' AS model, session_id, CAST(user_id AS VARCHAR) AS other_key, count(*) AS occurrences
FROM fct_sessions GROUP BY session_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_purchase_funnels', session_id, CAST(step_no AS VARCHAR), count(*)
FROM fct_purchase_funnels GROUP BY session_id, step_no HAVING count(*) > 1
