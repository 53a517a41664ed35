-- Price per square metre by kilometre from the centre in Saint Petersburg.
WITH c AS (SELECT *, last_price / nullif(total_area, 0) AS ppm,
                  CAST(coalesce(round_even(cityCenters_nearest / 1000, 0), 0) AS BIGINT) AS center_km,
                  CASE WHEN floor = 1 THEN 'первый' WHEN floor = floors_total THEN 'последний' ELSE 'другой' END AS floor_type
           FROM @clean_listings@ AS cl),
s AS (SELECT * FROM c WHERE locality_name = 'Санкт-Петербург' AND center_km > 0),
r AS (SELECT CASE WHEN regr_count(cityCenters_nearest, ppm) >= 2 AND regr_sxx(cityCenters_nearest, ppm) > 0
                       AND regr_syy(cityCenters_nearest, ppm) > 0
                  THEN regr_sxy(cityCenters_nearest, ppm) / sqrt(regr_sxx(cityCenters_nearest, ppm) * regr_syy(cityCenters_nearest, ppm)) END AS r
      FROM s)
SELECT center_km, count(*) AS listings, avg(ppm) AS price_per_m2_mean, quantile_cont(ppm, 0.5) AS price_per_m2_median,
       count(*) FILTER (WHERE floor_type = 'первый') / count(*) AS first_share,
       count(*) FILTER (WHERE floor_type = 'последний') / count(*) AS last_share,
       (SELECT r FROM r) AS r_distance
FROM s GROUP BY center_km
