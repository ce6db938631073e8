SELECT locality, n_listings, median_rent, median_rent_per_sqft, avg_metro_km, tier FROM localities
