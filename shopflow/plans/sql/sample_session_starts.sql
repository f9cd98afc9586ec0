SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state, postal_code, browser,
       traffic_source, uri, event_type
FROM web_events WHERE user_id IS NOT NULL AND sequence_number = 1
ORDER BY md5('0:' || CAST(id AS VARCHAR)), id LIMIT 100
