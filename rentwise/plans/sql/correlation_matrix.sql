WITH comp AS (
  SELECT CAST(c.price AS DOUBLE) AS price, c.area_sqft, CAST(c.bhk AS DOUBLE) AS bhk, c.floor, c.metro_km, l.median_rent
  FROM cleaned c LEFT JOIN localities l ON c.locality = l.locality
  WHERE c.price IS NOT NULL AND c.area_sqft IS NOT NULL AND c.bhk IS NOT NULL AND c.floor IS NOT NULL
    AND c.metro_km IS NOT NULL AND l.median_rent IS NOT NULL
)
SELECT 'price' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 THEN 1.0 END AS r FROM comp
UNION ALL SELECT 'price' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(area_sqft) > 0 THEN covar_samp(price, area_sqft) / (stddev_samp(price) * stddev_samp(area_sqft)) END AS r FROM comp
UNION ALL SELECT 'price' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(bhk) > 0 THEN covar_samp(price, bhk) / (stddev_samp(price) * stddev_samp(bhk)) END AS r FROM comp
UNION ALL SELECT 'price' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(floor) > 0 THEN covar_samp(price, floor) / (stddev_samp(price) * stddev_samp(floor)) END AS r FROM comp
UNION ALL SELECT 'price' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(metro_km) > 0 THEN covar_samp(price, metro_km) / (stddev_samp(price) * stddev_samp(metro_km)) END AS r FROM comp
UNION ALL SELECT 'price' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(median_rent) > 0 THEN covar_samp(price, median_rent) / (stddev_samp(price) * stddev_samp(median_rent)) END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 AND stddev_samp(price) > 0 THEN covar_samp(area_sqft, price) / (stddev_samp(area_sqft) * stddev_samp(price)) END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 THEN 1.0 END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 AND stddev_samp(bhk) > 0 THEN covar_samp(area_sqft, bhk) / (stddev_samp(area_sqft) * stddev_samp(bhk)) END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 AND stddev_samp(floor) > 0 THEN covar_samp(area_sqft, floor) / (stddev_samp(area_sqft) * stddev_samp(floor)) END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 AND stddev_samp(metro_km) > 0 THEN covar_samp(area_sqft, metro_km) / (stddev_samp(area_sqft) * stddev_samp(metro_km)) END AS r FROM comp
UNION ALL SELECT 'area_sqft' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(area_sqft) > 0 AND stddev_samp(median_rent) > 0 THEN covar_samp(area_sqft, median_rent) / (stddev_samp(area_sqft) * stddev_samp(median_rent)) END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 AND stddev_samp(price) > 0 THEN covar_samp(bhk, price) / (stddev_samp(bhk) * stddev_samp(price)) END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 AND stddev_samp(area_sqft) > 0 THEN covar_samp(bhk, area_sqft) / (stddev_samp(bhk) * stddev_samp(area_sqft)) END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 THEN 1.0 END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 AND stddev_samp(floor) > 0 THEN covar_samp(bhk, floor) / (stddev_samp(bhk) * stddev_samp(floor)) END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 AND stddev_samp(metro_km) > 0 THEN covar_samp(bhk, metro_km) / (stddev_samp(bhk) * stddev_samp(metro_km)) END AS r FROM comp
UNION ALL SELECT 'bhk' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(bhk) > 0 AND stddev_samp(median_rent) > 0 THEN covar_samp(bhk, median_rent) / (stddev_samp(bhk) * stddev_samp(median_rent)) END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 AND stddev_samp(price) > 0 THEN covar_samp(floor, price) / (stddev_samp(floor) * stddev_samp(price)) END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 AND stddev_samp(area_sqft) > 0 THEN covar_samp(floor, area_sqft) / (stddev_samp(floor) * stddev_samp(area_sqft)) END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 AND stddev_samp(bhk) > 0 THEN covar_samp(floor, bhk) / (stddev_samp(floor) * stddev_samp(bhk)) END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 THEN 1.0 END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 AND stddev_samp(metro_km) > 0 THEN covar_samp(floor, metro_km) / (stddev_samp(floor) * stddev_samp(metro_km)) END AS r FROM comp
UNION ALL SELECT 'floor' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(floor) > 0 AND stddev_samp(median_rent) > 0 THEN covar_samp(floor, median_rent) / (stddev_samp(floor) * stddev_samp(median_rent)) END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 AND stddev_samp(price) > 0 THEN covar_samp(metro_km, price) / (stddev_samp(metro_km) * stddev_samp(price)) END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 AND stddev_samp(area_sqft) > 0 THEN covar_samp(metro_km, area_sqft) / (stddev_samp(metro_km) * stddev_samp(area_sqft)) END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 AND stddev_samp(bhk) > 0 THEN covar_samp(metro_km, bhk) / (stddev_samp(metro_km) * stddev_samp(bhk)) END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 AND stddev_samp(floor) > 0 THEN covar_samp(metro_km, floor) / (stddev_samp(metro_km) * stddev_samp(floor)) END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 THEN 1.0 END AS r FROM comp
UNION ALL SELECT 'metro_km' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(metro_km) > 0 AND stddev_samp(median_rent) > 0 THEN covar_samp(metro_km, median_rent) / (stddev_samp(metro_km) * stddev_samp(median_rent)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'price' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 AND stddev_samp(price) > 0 THEN covar_samp(median_rent, price) / (stddev_samp(median_rent) * stddev_samp(price)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'area_sqft' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 AND stddev_samp(area_sqft) > 0 THEN covar_samp(median_rent, area_sqft) / (stddev_samp(median_rent) * stddev_samp(area_sqft)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'bhk' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 AND stddev_samp(bhk) > 0 THEN covar_samp(median_rent, bhk) / (stddev_samp(median_rent) * stddev_samp(bhk)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'floor' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 AND stddev_samp(floor) > 0 THEN covar_samp(median_rent, floor) / (stddev_samp(median_rent) * stddev_samp(floor)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'metro_km' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 AND stddev_samp(metro_km) > 0 THEN covar_samp(median_rent, metro_km) / (stddev_samp(median_rent) * stddev_samp(metro_km)) END AS r FROM comp
UNION ALL SELECT 'median_rent' AS col_a, 'median_rent' AS col_b, CASE WHEN count(*) >= 2 AND stddev_samp(median_rent) > 0 THEN 1.0 END AS r FROM comp
