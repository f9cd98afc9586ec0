SELECT * FROM stg_distribution_centers
