SELECT l.order_item_id, o.order_id, o.user_id, l.sale_price,
       h.country AS user_country_at_purchase, h.state AS user_state_at_purchase,
       h.city AS user_city_at_purchase, h.traffic_source AS user_traffic_source_at_purchase
FROM stg_orders o
LEFT JOIN stg_order_items l USING (order_id)
LEFT JOIN LATERAL (
  SELECT * FROM user_history v
  WHERE v.user_id = o.user_id AND v.valid_from <= o.created_at AND (v.valid_to IS NULL OR v.valid_to > o.created_at)
  ORDER BY v.valid_from DESC, v.id DESC LIMIT 1
) h ON TRUE
