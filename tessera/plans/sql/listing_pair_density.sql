-- Grid counts of area and centre distance against price, 20 bins per axis.
WITH s AS (SELECT 'total_area' AS x, 'last_price' AS y, total_area AS xv, last_price AS yv FROM listings
           WHERE total_area IS NOT NULL AND last_price IS NOT NULL
           UNION ALL SELECT 'cityCenters_nearest', 'last_price', cityCenters_nearest, last_price FROM listings
           WHERE cityCenters_nearest IS NOT NULL AND last_price IS NOT NULL),
e0 AS (SELECT x, y, min(xv) AS xl, max(xv) AS xh, min(yv) AS yl, max(yv) AS yh FROM s GROUP BY x, y),
e AS (SELECT x, y, CASE WHEN xl = xh THEN xl - 0.5 ELSE xl END AS xl, CASE WHEN xl = xh THEN xh + 0.5 ELSE xh END AS xh,
             CASE WHEN yl = yh THEN yl - 0.5 ELSE yl END AS yl, CASE WHEN yl = yh THEN yh + 0.5 ELSE yh END AS yh FROM e0)
SELECT s.x, s.y, CAST(least(floor((s.xv - e.xl) * 20 / (e.xh - e.xl)), 19) AS INTEGER) AS x_bin,
       CAST(least(floor((s.yv - e.yl) * 20 / (e.yh - e.yl)), 19) AS INTEGER) AS y_bin, count(*) AS listings
FROM s JOIN e ON e.x = s.x AND e.y = s.y GROUP BY 1, 2, 3, 4
