SELECT url, rps AS rent_per_sqft, coalesce(rps BETWEEN 20 AND 600, false) AS in_band
FROM (SELECT url, CASE WHEN area_sqft = 0 THEN NULL ELSE round_even(price / area_sqft * 10, 0) / 10 END AS rps FROM deduped)
