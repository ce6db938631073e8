WITH price_vals AS (SELECT CAST(price AS DOUBLE) AS v FROM cleaned WHERE price IS NOT NULL),
log_price_vals AS (SELECT ln(1 + CAST(price AS DOUBLE)) AS v FROM cleaned WHERE price IS NOT NULL)
SELECT 'price' AS series, e.bin, e.bin_lo, e.bin_hi,
  (SELECT count(*) FROM price_vals c WHERE
     (e.lo = e.hi AND e.bin = 1)
     OR (e.lo < e.hi AND c.v >= e.bin_lo AND (c.v < e.bin_hi OR (e.bin = 40 AND c.v <= e.hi)))) AS n
FROM (SELECT b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 40) AS bin_lo, r.lo + b.bin * ((r.hi - r.lo) / 40) AS bin_hi, r.lo, r.hi
      FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41)) b,
           (SELECT min(v) AS lo, max(v) AS hi FROM price_vals) r) e
UNION ALL
SELECT 'log_price' AS series, e.bin, e.bin_lo, e.bin_hi,
  (SELECT count(*) FROM log_price_vals c WHERE
     (e.lo = e.hi AND e.bin = 1)
     OR (e.lo < e.hi AND c.v >= e.bin_lo AND (c.v < e.bin_hi OR (e.bin = 40 AND c.v <= e.hi)))) AS n
FROM (SELECT b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 40) AS bin_lo, r.lo + b.bin * ((r.hi - r.lo) / 40) AS bin_hi, r.lo, r.hi
      FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41)) b,
           (SELECT min(v) AS lo, max(v) AS hi FROM log_price_vals) r) e
