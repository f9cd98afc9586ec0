SELECT * FROM int_users_inferred_in_orders
