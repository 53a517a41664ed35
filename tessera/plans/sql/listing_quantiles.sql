-- Exact quantiles of raw price, area, ceiling height and days listed.
SELECT 'last_price' AS "column", CAST(0.0012 AS DOUBLE) AS prob, count(last_price) AS n, quantile_cont(last_price, 0.0012) AS value FROM listings
UNION ALL SELECT 'last_price' AS "column", CAST(0.01 AS DOUBLE) AS prob, count(last_price) AS n, quantile_cont(last_price, 0.01) AS value FROM listings
UNION ALL SELECT 'last_price' AS "column", CAST(0.5 AS DOUBLE) AS prob, count(last_price) AS n, quantile_cont(last_price, 0.5) AS value FROM listings
UNION ALL SELECT 'last_price' AS "column", CAST(0.99 AS DOUBLE) AS prob, count(last_price) AS n, quantile_cont(last_price, 0.99) AS value FROM listings
UNION ALL SELECT 'last_price' AS "column", CAST(0.9988 AS DOUBLE) AS prob, count(last_price) AS n, quantile_cont(last_price, 0.9988) AS value FROM listings
UNION ALL SELECT 'total_area' AS "column", CAST(0.0012 AS DOUBLE) AS prob, count(total_area) AS n, quantile_cont(total_area, 0.0012) AS value FROM listings
UNION ALL SELECT 'total_area' AS "column", CAST(0.01 AS DOUBLE) AS prob, count(total_area) AS n, quantile_cont(total_area, 0.01) AS value FROM listings
UNION ALL SELECT 'total_area' AS "column", CAST(0.5 AS DOUBLE) AS prob, count(total_area) AS n, quantile_cont(total_area, 0.5) AS value FROM listings
UNION ALL SELECT 'total_area' AS "column", CAST(0.99 AS DOUBLE) AS prob, count(total_area) AS n, quantile_cont(total_area, 0.99) AS value FROM listings
UNION ALL SELECT 'total_area' AS "column", CAST(0.9988 AS DOUBLE) AS prob, count(total_area) AS n, quantile_cont(total_area, 0.9988) AS value FROM listings
UNION ALL SELECT 'ceiling_height' AS "column", CAST(0.0012 AS DOUBLE) AS prob, count(ceiling_height) AS n, quantile_cont(ceiling_height, 0.0012) AS value FROM listings
UNION ALL SELECT 'ceiling_height' AS "column", CAST(0.01 AS DOUBLE) AS prob, count(ceiling_height) AS n, quantile_cont(ceiling_height, 0.01) AS value FROM listings
UNION ALL SELECT 'ceiling_height' AS "column", CAST(0.5 AS DOUBLE) AS prob, count(ceiling_height) AS n, quantile_cont(ceiling_height, 0.5) AS value FROM listings
UNION ALL SELECT 'ceiling_height' AS "column", CAST(0.99 AS DOUBLE) AS prob, count(ceiling_height) AS n, quantile_cont(ceiling_height, 0.99) AS value FROM listings
UNION ALL SELECT 'ceiling_height' AS "column", CAST(0.9988 AS DOUBLE) AS prob, count(ceiling_height) AS n, quantile_cont(ceiling_height, 0.9988) AS value FROM listings
UNION ALL SELECT 'days_exposition' AS "column", CAST(0.0012 AS DOUBLE) AS prob, count(days_exposition) AS n, quantile_cont(days_exposition, 0.0012) AS value FROM listings
UNION ALL SELECT 'days_exposition' AS "column", CAST(0.01 AS DOUBLE) AS prob, count(days_exposition) AS n, quantile_cont(days_exposition, 0.01) AS value FROM listings
UNION ALL SELECT 'days_exposition' AS "column", CAST(0.5 AS DOUBLE) AS prob, count(days_exposition) AS n, quantile_cont(days_exposition, 0.5) AS value FROM listings
UNION ALL SELECT 'days_exposition' AS "column", CAST(0.99 AS DOUBLE) AS prob, count(days_exposition) AS n, quantile_cont(days_exposition, 0.99) AS value FROM listings
UNION ALL SELECT 'days_exposition' AS "column", CAST(0.9988 AS DOUBLE) AS prob, count(days_exposition) AS n, quantile_cont(days_exposition, 0.9988) AS value FROM listings
