SELECT * FROM dim_distribution_centers
