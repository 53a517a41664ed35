-- Listings, median and mean price by weekday, month and year listed; mean area by year.
WITH f AS (SELECT * FROM @listing_features@ AS lf),
s AS (SELECT 'weekday' AS dimension, weekday AS value, last_price, total_area FROM f
      UNION ALL SELECT 'month', month, last_price, total_area FROM f
      UNION ALL SELECT 'year', year, last_price, total_area FROM f)
SELECT dimension, CAST(value AS INTEGER) AS value, count(*) AS listings, quantile_cont(last_price, 0.5) AS price_median,
       avg(last_price) AS price_mean, CASE WHEN dimension = 'year' THEN avg(total_area) END AS area_mean
FROM s GROUP BY dimension, value
