SELECT text_id, nullif(url, '') AS url, nullif(locality, '') AS locality, nullif(city, '') AS city,
  CASE WHEN isfinite(TRY_CAST(bhk AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(bhk AS DOUBLE)) AS INTEGER) END AS bhk,
  CASE WHEN isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(price AS DOUBLE)) AS BIGINT) END AS price,
  TRY_CAST(area_sqft AS DOUBLE) AS area_sqft, TRY_CAST(floor AS DOUBLE) AS floor, nullif(furnishing, '') AS furnishing,
  TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lng AS DOUBLE) AS lng,
  CASE location_exact WHEN 'True' THEN true WHEN 'False' THEN false END AS location_exact
FROM listing_texts
