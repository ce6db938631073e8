WITH r AS (SELECT min(CAST(price AS DOUBLE)) AS lo, max(CAST(price AS DOUBLE)) AS hi FROM cleaned),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)),
e AS (SELECT b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 30) AS bin_lo, r.lo + b.bin * ((r.hi - r.lo) / 30) AS bin_hi, r.lo, r.hi FROM b, r)
SELECT e.bin, e.bin_lo, e.bin_hi,
  (SELECT count(*) FROM cleaned c WHERE
     (e.lo = e.hi AND e.bin = 1)
     OR (e.lo < e.hi AND c.price >= e.bin_lo AND (c.price < e.bin_hi OR (e.bin = 30 AND c.price <= e.hi)))) AS n
FROM e ORDER BY e.bin
