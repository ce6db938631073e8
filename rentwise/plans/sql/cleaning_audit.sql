SELECT * FROM (
  SELECT 1 AS step_no, 'price' AS step, count(*) AS rows_in,
    count(*) FILTER (WHERE price IS NOT NULL AND NOT (price BETWEEN 5000 AND 1000000)) AS out_of_band,
    count(*) - count(*) FILTER (WHERE price BETWEEN 5000 AND 1000000) AS removed, 0 AS imputed,
    count(*) FILTER (WHERE price BETWEEN 5000 AND 1000000) AS rows_out,
    CAST(min(price) AS DOUBLE) AS min_seen, CAST(max(price) AS DOUBLE) AS max_seen, CAST(NULL AS DOUBLE) AS fill_value
  FROM deduped
  UNION ALL
  SELECT 2, 'area', count(*), count(*) FILTER (WHERE area_sqft IS NOT NULL AND NOT (area_sqft BETWEEN 150 AND 10000)),
    count(*) - count(*) FILTER (WHERE area_sqft BETWEEN 150 AND 10000), 0,
    count(*) FILTER (WHERE area_sqft BETWEEN 150 AND 10000), min(area_sqft), max(area_sqft), NULL
  FROM deduped WHERE price BETWEEN 5000 AND 1000000
  UNION ALL
  SELECT 3, 'bhk', count(*), 0, 0, count(*) FILTER (WHERE bhk IS NULL), count(*), min(bhk), max(bhk), NULL FROM c_banded
  UNION ALL
  SELECT 4, 'floor', count(*), 0, 0, count(*) FILTER (WHERE floor IS NULL), count(*), min(floor), max(floor),
    (SELECT floor_fill FROM c_floor) FROM c_banded
  UNION ALL
  SELECT 5, 'unit_price', count(*), count(*) FILTER (WHERE rent_per_sqft IS NOT NULL AND NOT (rent_per_sqft BETWEEN 20 AND 600)),
    count(*) - count(*) FILTER (WHERE rent_per_sqft BETWEEN 20 AND 600), 0,
    count(*) FILTER (WHERE rent_per_sqft BETWEEN 20 AND 600), min(rent_per_sqft), max(rent_per_sqft), NULL
  FROM c_filled
) ORDER BY step_no
