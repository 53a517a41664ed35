-- Top five platforms and genres per region with their share of regional sales, 2014-2016.
WITH g AS (SELECT * FROM @clean_games@ AS cg WHERE year_of_release BETWEEN 2014 AND 2016),
r AS (SELECT 'na' AS region, platform, genre, na_sales AS sales FROM g
      UNION ALL SELECT 'eu', platform, genre, eu_sales FROM g
      UNION ALL SELECT 'jp', platform, genre, jp_sales FROM g),
t AS (SELECT region, sum(sales) AS total FROM r GROUP BY region),
d AS (SELECT region, 'platform' AS dimension, platform AS value, sum(sales) AS sales FROM r GROUP BY 1, 2, 3
      UNION ALL SELECT region, 'genre', genre, sum(sales) FROM r GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region, dimension ORDER BY sales DESC, value) AS INTEGER) AS rank FROM d)
SELECT k.region, k.dimension, k.value, k.rank, k.sales, k.sales / nullif(t.total, 0) AS share
FROM k JOIN t ON t.region = k.region WHERE k.rank <= 5
