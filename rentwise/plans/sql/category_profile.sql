SELECT column_name, value, n, count(*) OVER (PARTITION BY column_name) AS n_distinct FROM (
  SELECT 'furnishing' AS column_name, furnishing AS value, count(*) AS n FROM deduped WHERE furnishing IS NOT NULL GROUP BY furnishing
  UNION ALL
  SELECT 'locality', locality, count(*) FROM deduped WHERE locality IS NOT NULL GROUP BY locality
)
