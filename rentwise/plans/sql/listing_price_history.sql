WITH o AS (
  SELECT url, seq, scraped_at, price,
    CASE WHEN lag(seq) OVER w IS NULL OR (lag(price) OVER w IS DISTINCT FROM price) THEN 1 ELSE 0 END AS starts
  FROM distinct_rows WINDOW w AS (PARTITION BY url ORDER BY scraped_at, seq)
),
g AS (SELECT *, sum(starts) OVER (PARTITION BY url ORDER BY scraped_at, seq ROWS UNBOUNDED PRECEDING) AS period FROM o),
p AS (SELECT url, period, min(scraped_at) AS valid_from, any_value(price) AS price, count(*) AS n_rows FROM g GROUP BY url, period)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY period) AS valid_to, price, n_rows,
  period = max(period) OVER (PARTITION BY url) AS is_current
FROM p
