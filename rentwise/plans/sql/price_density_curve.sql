WITH vals AS (SELECT CAST(price AS DOUBLE) AS v FROM cleaned WHERE price IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM vals),
bw AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND sd > 0),
grid AS (
  SELECT CAST(range AS INTEGER) AS point,
    CASE WHEN range = 200 THEN bw.hi ELSE bw.lo + (range - 1) * ((bw.hi - bw.lo) / 199) END AS x, bw.n, bw.h, bw.lo, bw.hi
  FROM range(1, 201), bw
),
cnt AS (SELECT v, count(*) AS c FROM vals GROUP BY v),
k AS (
  SELECT g.point, g.x, g.n, g.h, g.lo, g.hi,
    sum(cnt.c * exp(-0.5 * ((g.x - cnt.v) / g.h) * ((g.x - cnt.v) / g.h)) / sqrt(2 * pi())) AS ks
  FROM grid g, cnt GROUP BY g.point, g.x, g.n, g.h, g.lo, g.hi
)
SELECT point, x, ks / (n * h) AS density, ks / (n * h) * n * ((hi - lo) / 30) AS count_scale FROM k ORDER BY point
