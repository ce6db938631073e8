SELECT url, seq, scraped_at, first_seen, n_sightings, locality, city, bhk, price, area_sqft, floor, furnishing, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, seq DESC) AS rn,
    min(scraped_at) OVER (PARTITION BY url) AS first_seen, count(*) OVER (PARTITION BY url) AS n_sightings
  FROM distinct_rows
) WHERE rn = 1
