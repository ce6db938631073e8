SELECT url, locality,
  CASE WHEN locality IS NOT NULL AND count(*) OVER (PARTITION BY locality) = 1 THEN 1 ELSE 0 END AS solo_locality
FROM cleaned
