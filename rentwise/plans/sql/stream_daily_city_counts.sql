SELECT city, CAST(timezone('UTC', scraped_at) AS DATE) AS day, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
  avg(price) FILTER (WHERE price IS NOT NULL AND price > 0) AS avg_price
FROM distinct_rows GROUP BY 1, 2
