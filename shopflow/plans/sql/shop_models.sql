-- The shop's models stated in DuckDB SQL over the raw tables (registered as
-- views under their own names).  Each job's reference query selects from them.
WITH
stg_users AS (
  SELECT
    id AS user_id, first_name, last_name, email, age, gender, country, state, city,
    traffic_source, created_at,
    CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain,
    CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 1) ELSE email END AS email_local
  FROM shop_users
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
stg_orders AS (
  SELECT order_id, user_id, status, gender, created_at, shipped_at, delivered_at, returned_at, num_of_item
  FROM shop_orders WHERE order_id IS NOT NULL
),
stg_order_items AS (
  SELECT id AS order_item_id, order_id, product_id, inventory_item_id, status,
         created_at, shipped_at, delivered_at, returned_at, sale_price
  FROM order_items
),
stg_products AS (
  SELECT id AS product_id, cost AS product_cost, category, brand, retail_price, department, sku,
         distribution_center_id
  FROM products
),
stg_inventory_items AS (
  SELECT id AS inventory_item_id, product_id, created_at, sold_at, cost AS inventory_item_cost,
         product_category, product_name, product_brand, product_retail_price, product_department,
         product_sku, product_distribution_center_id
  FROM inventory_items
),
stg_events AS (
  SELECT id AS event_id, user_id, sequence_number, session_id,
         CASE WHEN created_at LIKE '%+09'
              THEN CAST(left(created_at, length(created_at) - 3) AS TIMESTAMP) - INTERVAL 9 HOUR
              ELSE CAST(created_at AS TIMESTAMP) END AS created_at,
         ip_address, city, state, postal_code, browser AS browser_name, traffic_source, uri, event_type
  FROM web_events
),
stg_distribution_centers AS (
  SELECT id AS product_distribution_center_id, name AS product_distribution_center_name, latitude, longitude
  FROM distribution_centers
),
int_events_uri_parsed AS (
  SELECT event_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code,
         browser_name, traffic_source, uri, event_type,
         coalesce(user_id, -1) AS user_id,
         regexp_extract(uri, '^/product/([0-9]+)', 1) AS viewed_product_id,
         regexp_extract(uri, '^/department/([^/]+)/category/([^/]+)/brand/([^/]+)', 1) AS viewed_department_gender,
         regexp_extract(uri, '^/department/([^/]+)/category/([^/]+)/brand/([^/]+)', 2) AS viewed_category,
         regexp_extract(uri, '^/department/([^/]+)/category/([^/]+)/brand/([^/]+)', 3) AS viewed_brand
  FROM stg_events
),
int_users_inferred_in_events AS (
  SELECT user_id, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
  FROM stg_events WHERE user_id IS NOT NULL GROUP BY user_id
),
int_users_inferred_in_orders AS (
  SELECT user_id, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
  FROM stg_orders WHERE user_id IS NOT NULL GROUP BY user_id
),
dim_users AS (
  SELECT coalesce(account.user_id, seen.user_id) AS user_id, email_domain, country, traffic_source, created_at,
         if(account.user_id IS NULL, 'inferred', 'registered') AS user_type
  FROM stg_users account
  FULL JOIN (SELECT user_id FROM int_users_inferred_in_events UNION SELECT user_id FROM int_users_inferred_in_orders) seen
    ON account.user_id = seen.user_id
  UNION ALL
  SELECT -1, NULL, NULL, NULL, NULL, 'unknown'
),
dim_products AS (
  SELECT product_id, department, category, brand, sku, retail_price, product_cost, distribution_center_id
  FROM stg_products
),
dim_distribution_centers AS (
  SELECT product_distribution_center_id, product_distribution_center_name FROM stg_distribution_centers
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(DATE '2016-01-01',
          CAST(make_date(year(current_date) + 2, 12, 31) AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
),
fct_orders AS (
  SELECT o.order_id, o.user_id, CAST(strftime(o.created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
         o.status, o.num_of_item,
         coalesce(t.sale, 0.0) AS order_total_sale,
         coalesce(t.cost, 0.0) AS order_total_cost,
         coalesce(t.sale, 0.0) - coalesce(t.cost, 0.0) AS order_gross_profit,
         CAST(CAST(o.shipped_at AS DATE) - CAST(o.created_at AS DATE) AS INTEGER) AS ship_lead_days,
         CAST(CAST(o.delivered_at AS DATE) - CAST(o.created_at AS DATE) AS INTEGER) AS deliver_lead_days,
         o.status = 'Cancelled' AS is_cancelled,
         o.status = 'Returned' AS is_returned
  FROM stg_orders o
  LEFT JOIN (
    SELECT li.order_id, sum(li.sale_price) AS sale, sum(u.inventory_item_cost) AS cost
    FROM stg_order_items li LEFT JOIN stg_inventory_items u ON li.inventory_item_id = u.inventory_item_id
    GROUP BY li.order_id
  ) t ON o.order_id = t.order_id
),
fct_order_items AS (
  SELECT li.order_item_id, o.order_id, o.user_id, li.product_id, u.inventory_item_id,
         u.product_distribution_center_id,
         CAST(strftime(li.created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
         li.sale_price, u.inventory_item_cost,
         CAST(strftime(li.shipped_at, '%Y%m%d') AS INTEGER) AS shipped_date_key,
         CAST(strftime(li.delivered_at, '%Y%m%d') AS INTEGER) AS delivered_date_key,
         li.sale_price - u.inventory_item_cost AS gross_profit,
         CAST(CAST(li.shipped_at AS DATE) - CAST(li.created_at AS DATE) AS INTEGER) AS ship_lead_days,
         CAST(CAST(li.delivered_at AS DATE) - CAST(li.created_at AS DATE) AS INTEGER) AS deliver_lead_days
  FROM stg_orders o
  LEFT JOIN stg_order_items li ON o.order_id = li.order_id
  LEFT JOIN stg_inventory_items u ON li.inventory_item_id = u.inventory_item_id
),
fct_inventory_items AS (
  SELECT inventory_item_id, product_id, product_distribution_center_id,
         CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
         inventory_item_cost,
         CAST(strftime(sold_at, '%Y%m%d') AS INTEGER) AS sold_date_key,
         CAST(CAST(coalesce(sold_at, (SELECT greatest(max(created_at), max(sold_at)) FROM stg_inventory_items)) AS DATE)
              - CAST(created_at AS DATE) AS INTEGER) AS days_in_stock,
         sold_at IS NOT NULL AS is_sold
  FROM stg_inventory_items
),
fct_pageviews AS (
  SELECT event_id, session_id, user_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
         created_at, sequence_number, event_type, uri, viewed_product_id, viewed_department_gender,
         viewed_category, viewed_brand,
         sequence_number = 1 AS is_landing,
         sequence_number = max(sequence_number) OVER (PARTITION BY session_id) AS is_exit
  FROM int_events_uri_parsed
  WHERE event_type IN ('home', 'department', 'product')
),
fct_sessions AS (
  SELECT session_id, user_id, started_at, ended_at, event_count, page_view_count,
         has_product, has_cart, has_purchase, has_cancel, landed_uri, exited_uri, traffic_source, browser_name,
         CAST(strftime(started_at, '%Y%m%d') AS INTEGER) AS started_date_key,
         date_diff('second', started_at, ended_at) AS session_duration_sec,
         CASE WHEN has_cancel THEN 'cancelled' WHEN has_purchase THEN 'purchased'
              WHEN has_cart THEN 'cart_abandoned' ELSE 'browse_only' END AS session_outcome
  FROM (
    SELECT session_id, user_id,
           min(created_at) AS started_at, max(created_at) AS ended_at,
           count(event_id) AS event_count,
           count(*) FILTER (WHERE event_type IN ('home', 'department', 'product')) AS page_view_count,
           count(*) FILTER (WHERE event_type = 'product') > 0 AS has_product,
           count(*) FILTER (WHERE event_type = 'cart') > 0 AS has_cart,
           count(*) FILTER (WHERE event_type = 'purchase') > 0 AS has_purchase,
           count(*) FILTER (WHERE event_type = 'cancel') > 0 AS has_cancel,
           arg_min(uri, (created_at, sequence_number, event_id)) FILTER (WHERE uri IS NOT NULL) AS landed_uri,
           arg_max(uri, (created_at, sequence_number, event_id)) FILTER (WHERE uri IS NOT NULL) AS exited_uri,
           arg_min(traffic_source, (created_at, sequence_number, event_id)) FILTER (WHERE traffic_source IS NOT NULL) AS traffic_source,
           arg_min(browser_name, (created_at, sequence_number, event_id)) FILTER (WHERE browser_name IS NOT NULL) AS browser_name
    FROM int_events_uri_parsed
    GROUP BY session_id, user_id
  )
),
funnel_events AS (
  SELECT session_id, user_id, created_at, event_type,
         CAST(list_position(['home', 'department', 'product', 'cart', 'purchase'], event_type) AS INTEGER) AS step
  FROM int_events_uri_parsed
  WHERE list_contains(['home', 'department', 'product', 'cart', 'purchase'], event_type)
),
fct_purchase_funnels AS (
  SELECT e.session_id, e.step AS step_no, e.user_id,
         CAST(strftime(min(e.created_at), '%Y%m%d') AS INTEGER) AS reached_date_key,
         e.event_type AS step_name, min(e.created_at) AS reached_at,
         date_diff('second', any_value(whole.began), min(e.created_at)) AS time_from_session_start_sec,
         e.step < 5 AND NOT list_contains(any_value(whole.steps), e.step + 1) AS dropped_here
  FROM funnel_events e
  JOIN (SELECT session_id, min(created_at) AS began, list(DISTINCT step) AS steps FROM funnel_events GROUP BY session_id) whole
    ON e.session_id IS NOT DISTINCT FROM whole.session_id
  GROUP BY e.session_id, e.user_id, e.step, e.event_type
)
