WITH q AS (
  SELECT bhk, count(*) AS n, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
  FROM cleaned GROUP BY bhk
),
w AS (
  SELECT q.bhk, min(c.price) FILTER (WHERE c.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
         max(c.price) FILTER (WHERE c.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
  FROM q JOIN cleaned c ON c.bhk = q.bhk GROUP BY q.bhk
)
SELECT q.bhk, q.n, q.q1, q.median, q.q3, CAST(w.whisker_lo AS DOUBLE) AS whisker_lo, CAST(w.whisker_hi AS DOUBLE) AS whisker_hi,
  (SELECT count(*) FROM cleaned c WHERE c.bhk = q.bhk AND (c.price < w.whisker_lo OR c.price > w.whisker_hi)) AS n_outliers
FROM q JOIN w USING (bhk) ORDER BY q.bhk
