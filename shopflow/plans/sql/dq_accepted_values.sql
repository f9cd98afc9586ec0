SELECT 'dim_users' AS model, 'user_type' AS column_name, CAST(user_type AS VARCHAR) AS value, count(*) AS occurrences FROM dim_users WHERE user_type IS NOT NULL AND user_type NOT IN ('registered','inferred','unknown') GROUP BY user_type
UNION ALL
SELECT 'fct_orders' AS model, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS occurrences FROM fct_orders WHERE status IS NOT NULL AND status NOT IN ('Processing','Shipped','Complete','Cancelled','Returned') GROUP BY status
UNION ALL
SELECT 'fct_sessions' AS model, 'session_outcome' AS column_name, CAST(session_outcome AS VARCHAR) AS value, count(*) AS occurrences FROM fct_sessions WHERE session_outcome IS NOT NULL AND session_outcome NOT IN ('browse_only','cart_abandoned','purchased','cancelled') GROUP BY session_outcome
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'step_no' AS column_name, CAST(step_no AS VARCHAR) AS value, count(*) AS occurrences FROM fct_purchase_funnels WHERE step_no IS NOT NULL AND step_no NOT IN (1,2,3,4,5) GROUP BY step_no
UNION ALL
SELECT 'fct_purchase_funnels' AS model, 'step_name' AS column_name, CAST(step_name AS VARCHAR) AS value, count(*) AS occurrences FROM fct_purchase_funnels WHERE step_name IS NOT NULL AND step_name NOT IN ('home','department','product','cart','purchase') GROUP BY step_name
UNION ALL
SELECT 'fct_pageviews' AS model, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS value, count(*) AS occurrences FROM fct_pageviews WHERE event_type IS NOT NULL AND event_type NOT IN ('home','department','product') GROUP BY event_type
