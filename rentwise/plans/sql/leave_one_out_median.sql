SELECT url, locality, rent_per_sqft, median_rps_loo FROM loo
