-- Derived features of the cleaned listings.
WITH c AS (SELECT * FROM @clean_listings@ AS cl)
SELECT last_price, total_area, floor, floors_total, cityCenters_nearest, last_price / nullif(total_area, 0) AS price_per_m2,
       CAST(isodow(first_day_exposition) - 1 AS INTEGER) AS weekday, CAST(month(first_day_exposition) AS INTEGER) AS month,
       CAST(year(first_day_exposition) AS INTEGER) AS year,
       CASE WHEN floor = 1 THEN 'первый' WHEN floor = floors_total THEN 'последний' ELSE 'другой' END AS floor_type,
       CASE WHEN floor = 1 THEN 1 WHEN floor = floors_total THEN 2 ELSE 3 END AS floor_code,
       CAST(coalesce(round_even(cityCenters_nearest / 1000, 0), 0) AS BIGINT) AS center_km
FROM c
