WITH r AS (
  SELECT seq, url, scraped_at, price, area_sqft, lat, lng,
    CASE WHEN area_sqft = 0 THEN NULL ELSE round_even(price / area_sqft * 10, 0) / 10 END AS rent_per_sqft
  FROM distinct_rows
  WHERE price BETWEEN 5000 AND 1000000 AND area_sqft BETWEEN 150 AND 10000
)
SELECT r.seq, r.url, r.scraped_at, r.price, r.area_sqft, r.rent_per_sqft,
  CASE WHEN r.lat IS NULL OR r.lng IS NULL THEN NULL ELSE
    round_even(min(2 * 6371.0 * asin(sqrt(least(
      pow(sin(radians(s.s_lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(s.s_lat)) * pow(sin(radians(s.s_lng - r.lng) / 2), 2), 1.0)))) * 100, 0) / 100
  END AS metro_km
FROM r LEFT JOIN stations_ok s ON TRUE
WHERE r.rent_per_sqft BETWEEN 20 AND 600
GROUP BY r.seq, r.url, r.scraped_at, r.price, r.area_sqft, r.rent_per_sqft, r.lat, r.lng
