SELECT * FROM int_events_uri_parsed
