SELECT * FROM fct_purchase_funnels
