-- Days listed: count, min, max, median and mean, overall and per year listed.
WITH c AS (SELECT CAST(year(first_day_exposition) AS INTEGER) AS year, days_exposition
           FROM @clean_listings@ AS cl WHERE days_exposition IS NOT NULL)
SELECT year, count(*) AS n, min(days_exposition) AS min, max(days_exposition) AS max,
       quantile_cont(days_exposition, 0.5) AS median, avg(days_exposition) AS mean FROM c GROUP BY year
UNION ALL
SELECT NULL, count(*), min(days_exposition), max(days_exposition), quantile_cont(days_exposition, 0.5), avg(days_exposition) FROM c
