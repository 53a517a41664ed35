-- Regional sales by age rating, 2014-2016.
SELECT rating, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales
FROM @clean_games@ AS g WHERE year_of_release BETWEEN 2014 AND 2016 GROUP BY rating
