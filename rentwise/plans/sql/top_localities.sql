SELECT locality, median_rent_per_sqft, tier FROM localities WHERE n_listings >= 2
ORDER BY median_rent_per_sqft DESC, locality ASC LIMIT 15
