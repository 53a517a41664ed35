-- Summary of per-release total sales by platform and by genre, 2014-2016.
WITH g AS (SELECT * FROM @clean_games@ AS cg WHERE year_of_release BETWEEN 2014 AND 2016),
s AS (SELECT 'platform' AS dimension, platform AS value, total_sales FROM g
      UNION ALL SELECT 'genre', genre, total_sales FROM g)
SELECT dimension, value, count(total_sales) AS n, avg(total_sales) AS mean, stddev_samp(total_sales) AS std,
       min(total_sales) AS min, quantile_cont(total_sales, 0.25) AS q1, quantile_cont(total_sales, 0.5) AS median,
       quantile_cont(total_sales, 0.75) AS q3, max(total_sales) AS max
FROM s GROUP BY dimension, value
