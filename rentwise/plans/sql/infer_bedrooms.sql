SELECT url, area_sqft,
  coalesce(bhk, CASE WHEN area_sqft IS NOT NULL THEN CAST(least(greatest(round_even(area_sqft / 450.0, 0), 1), 6) AS INTEGER) END) AS bhk,
  (bhk IS NULL AND area_sqft IS NOT NULL) AS bhk_inferred
FROM deduped
