SELECT split_part(url, '?', 1) AS base_url, count(DISTINCT url) AS n_variants, count(*) AS n_rows,
  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM raw_listings GROUP BY 1 HAVING count(DISTINCT url) > 1
