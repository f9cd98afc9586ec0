SELECT * FROM stg_inventory_items
