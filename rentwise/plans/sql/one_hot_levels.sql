WITH levels AS (
  SELECT DISTINCT 'furnishing' AS col, furnishing AS level FROM features
  UNION SELECT DISTINCT 'tier', tier FROM features
)
SELECT f.url, l.col || '_' || l.level AS indicator,
  CAST(CASE WHEN (l.col = 'furnishing' AND f.furnishing = l.level) OR (l.col = 'tier' AND f.tier = l.level) THEN 1 ELSE 0 END AS INTEGER) AS value
FROM features f, levels l
