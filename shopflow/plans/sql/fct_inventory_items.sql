SELECT * FROM fct_inventory_items
