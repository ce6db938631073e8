SELECT 'listings' AS table_name, count(*) AS n_rows FROM cleaned
UNION ALL SELECT 'localities', count(*) FROM localities
