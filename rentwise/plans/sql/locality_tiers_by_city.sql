WITH prof AS (
  SELECT city, locality, count(*) AS n_listings, median(CAST(price AS DOUBLE)) AS median_rent,
         median(rent_per_sqft) AS median_rent_per_sqft,
         round_even(sum(CAST(round(metro_km * 100) AS BIGINT)) / count(metro_km), 0) / 100 AS avg_metro_km
  FROM cleaned WHERE locality IS NOT NULL GROUP BY city, locality
),
edges AS (
  SELECT city, quantile_cont(median_rent_per_sqft, 1 / 3) AS t1, quantile_cont(median_rent_per_sqft, 2 / 3) AS t2
  FROM prof GROUP BY city
)
SELECT p.city, p.locality, p.n_listings, p.median_rent, p.median_rent_per_sqft, p.avg_metro_km,
  CASE WHEN round_even(p.median_rent_per_sqft * 1e6, 0) / 1e6 <= round_even(e.t1 * 1e6, 0) / 1e6 THEN 'budget'
       WHEN round_even(p.median_rent_per_sqft * 1e6, 0) / 1e6 <= round_even(e.t2 * 1e6, 0) / 1e6 THEN 'mid'
       ELSE 'premium' END AS tier
FROM prof p JOIN edges e USING (city)
