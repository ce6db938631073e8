SELECT row_number() OVER (ORDER BY median_rent_per_sqft DESC, locality ASC) AS psf_rank,
  locality, n_listings, median_rent, median_rent_per_sqft, avg_metro_km, tier FROM localities
