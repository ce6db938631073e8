SELECT url, seq, scraped_at, locality, city, bhk, price, area_sqft FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM raw_listings) WHERE rn = 1
