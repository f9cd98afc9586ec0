SELECT count(ship_lead_days) AS ship_orders, avg(ship_lead_days) AS ship_mean,
       quantile_cont(ship_lead_days, 0.5) AS ship_median, quantile_cont(ship_lead_days, 0.9) AS ship_p90,
       count(deliver_lead_days) AS deliver_orders, avg(deliver_lead_days) AS deliver_mean,
       quantile_cont(deliver_lead_days, 0.5) AS deliver_median, quantile_cont(deliver_lead_days, 0.9) AS deliver_p90
FROM fct_orders
