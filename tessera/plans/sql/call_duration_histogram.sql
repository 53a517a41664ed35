-- Ten equal-width bins of single call durations over distinct calls, empty bins included.
WITH c AS (SELECT id, min(duration) AS x FROM calls GROUP BY id),
     e0 AS (SELECT min(x) AS lo, max(x) AS hi FROM c),
     e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
                  CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM e0),
     b AS (SELECT CAST(least(floor((x - lo) * 10 / (hi - lo)), 9) AS INTEGER) AS bin FROM c, e),
     grid AS (SELECT CAST(g AS INTEGER) AS bin FROM range(0, 10) t(g))
SELECT grid.bin, e.lo + grid.bin * (e.hi - e.lo) / 10 AS bin_lo, e.lo + (grid.bin + 1) * (e.hi - e.lo) / 10 AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = grid.bin) AS calls
FROM grid, e
