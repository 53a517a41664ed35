-- Correlation across localities of the mean price with mean area and mean centre distance.
WITH m AS (SELECT locality_name, avg(last_price) AS price, avg(total_area) AS total_area, avg(cityCenters_nearest) AS cc
           FROM @clean_listings@ AS cl WHERE locality_name IS NOT NULL GROUP BY locality_name),
s AS (SELECT 'total_area' AS feature, total_area AS v, price FROM m UNION ALL SELECT 'cityCenters_nearest', cc, price FROM m)
SELECT feature, regr_count(v, price) AS localities,
       CASE WHEN regr_count(v, price) >= 2 AND regr_sxx(v, price) > 0 AND regr_syy(v, price) > 0
            THEN regr_sxy(v, price) / sqrt(regr_sxx(v, price) * regr_syy(v, price)) END AS r
FROM s GROUP BY feature
