-- Pearson r of listing price with nine features.
WITH c AS (SELECT *, CASE WHEN floor = 1 THEN 1 WHEN floor = floors_total THEN 2 ELSE 3 END AS floor_code,
                  CAST(coalesce(round_even(cityCenters_nearest / 1000, 0), 0) AS BIGINT) AS center_km,
                  isodow(first_day_exposition) - 1 AS weekday, month(first_day_exposition) AS month,
                  year(first_day_exposition) AS year
           FROM @clean_listings@ AS cl),
s AS (SELECT 'total_area' AS feature, total_area AS v, last_price FROM c
      UNION ALL SELECT 'living_area', living_area, last_price FROM c
      UNION ALL SELECT 'kitchen_area', kitchen_area, last_price FROM c
      UNION ALL SELECT 'rooms', rooms, last_price FROM c
      UNION ALL SELECT 'floor_code', floor_code, last_price FROM c
      UNION ALL SELECT 'center_km', center_km, last_price FROM c
      UNION ALL SELECT 'weekday', weekday, last_price FROM c
      UNION ALL SELECT 'month', month, last_price FROM c
      UNION ALL SELECT 'year', year, last_price FROM c)
SELECT feature, regr_count(v, last_price) AS pairs,
       CASE WHEN regr_count(v, last_price) >= 2 AND regr_sxx(v, last_price) > 0 AND regr_syy(v, last_price) > 0
            THEN regr_sxy(v, last_price) / sqrt(regr_sxx(v, last_price) * regr_syy(v, last_price)) END AS r
FROM s GROUP BY feature
