WITH firsts AS (SELECT url, min(scrape_page) AS scrape_page FROM distinct_rows GROUP BY url),
new_per_page AS (SELECT scrape_page, count(*) AS n_new FROM firsts GROUP BY scrape_page),
pages AS (
  SELECT scrape_page, min(price) FILTER (WHERE price IS NOT NULL AND price <> 0) AS min_price,
    max(price) FILTER (WHERE price IS NOT NULL AND price <> 0) AS max_price,
    CAST(floor(sum(price) FILTER (WHERE price IS NOT NULL AND price <> 0) / count(price) FILTER (WHERE price IS NOT NULL AND price <> 0)) AS BIGINT) AS mean_price_floor
  FROM distinct_rows GROUP BY scrape_page
)
SELECT p.scrape_page, coalesce(n.n_new, 0) AS n_new,
  sum(coalesce(n.n_new, 0)) OVER (ORDER BY p.scrape_page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  p.min_price, p.max_price, p.mean_price_floor
FROM pages p LEFT JOIN new_per_page n USING (scrape_page)
