-- Twenty equal-width bins of monthly revenue per plan, each plan with its own edges.
WITH b AS (SELECT tariff, CAST(revenue AS DOUBLE) AS x FROM @monthly_bill@ AS mb),
     e0 AS (SELECT tariff, min(x) AS lo, max(x) AS hi FROM b GROUP BY tariff),
     e AS (SELECT tariff, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
                  CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM e0),
     tagged AS (SELECT b.tariff, CAST(least(floor((b.x - e.lo) * 20 / (e.hi - e.lo)), 19) AS INTEGER) AS bin
                FROM b JOIN e USING (tariff)),
     counts AS (SELECT tariff, bin, count(*) AS n FROM tagged GROUP BY 1, 2),
     grid AS (SELECT e.tariff, e.lo, e.hi, CAST(g AS INTEGER) AS bin FROM e, range(0, 20) t(g))
SELECT grid.tariff, grid.bin, grid.lo + grid.bin * (grid.hi - grid.lo) / 20 AS bin_lo,
       grid.lo + (grid.bin + 1) * (grid.hi - grid.lo) / 20 AS bin_hi, coalesce(counts.n, 0) AS user_months
FROM grid LEFT JOIN counts ON counts.tariff = grid.tariff AND counts.bin = grid.bin
