SELECT column_name, n_null, n_null / n AS null_share FROM (
SELECT 'seq' AS column_name, count(*) FILTER (WHERE seq IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'scrape_page' AS column_name, count(*) FILTER (WHERE scrape_page IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'scraped_at' AS column_name, count(*) FILTER (WHERE scraped_at IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'source' AS column_name, count(*) FILTER (WHERE source IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'locality' AS column_name, count(*) FILTER (WHERE locality IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'bhk' AS column_name, count(*) FILTER (WHERE bhk IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'price_unit' AS column_name, count(*) FILTER (WHERE price_unit IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'deposit' AS column_name, count(*) FILTER (WHERE deposit IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'area_sqft' AS column_name, count(*) FILTER (WHERE area_sqft IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'floor' AS column_name, count(*) FILTER (WHERE floor IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'total_floors' AS column_name, count(*) FILTER (WHERE total_floors IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'furnishing' AS column_name, count(*) FILTER (WHERE furnishing IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'scraped_locality' AS column_name, count(*) FILTER (WHERE scraped_locality IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'lat' AS column_name, count(*) FILTER (WHERE lat IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'lng' AS column_name, count(*) FILTER (WHERE lng IS NULL) AS n_null, count(*) AS n FROM raw_listings
UNION ALL SELECT 'location_exact' AS column_name, count(*) FILTER (WHERE location_exact IS NULL) AS n_null, count(*) AS n FROM raw_listings
) ORDER BY n_null DESC, column_name ASC
