-- Rows kept and lost by each of the nine listing rules.
WITH k AS (SELECT avg(total_area) FILTER (WHERE living_area IS NOT NULL) / avg(living_area) AS k FROM listings),
r0 AS (
  SELECT total_images, last_price, total_area, strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S') AS first_day_exposition,
         rooms, CASE WHEN ceiling_height >= 9 THEN ceiling_height / 10 ELSE ceiling_height END AS ceiling_height,
         floors_total, coalesce(living_area, total_area / (SELECT k FROM k)) AS living_area, floor,
         coalesce(is_apartment, false) AS is_apartment, studio, open_plan, kitchen_area, coalesce(balcony, 0) AS balcony,
         regexp_replace(replace(locality_name, 'ё', 'е'), '^[^А-Я]+([А-Я])', '\1') AS locality_name,
         airports_nearest, cityCenters_nearest, parks_around3000, parks_nearest, ponds_around3000, ponds_nearest,
         days_exposition
  FROM listings),
f1 AS (SELECT * REPLACE (coalesce(ceiling_height, (SELECT quantile_cont(ceiling_height, 0.5) FROM r0)) AS ceiling_height) FROM r0),
r1 AS (SELECT * FROM f1 WHERE ceiling_height IS NOT NULL AND ceiling_height >= 2.4 AND ceiling_height <= 4),
f2 AS (SELECT * REPLACE (coalesce(total_images, CAST(trunc((SELECT quantile_cont(total_images, 0.5) FROM r1)) AS BIGINT)) AS total_images) FROM r1),
r2 AS (SELECT * FROM f2 WHERE total_images IS NOT NULL AND total_images <= 20),
f3 AS (SELECT * REPLACE (coalesce(last_price, (SELECT quantile_cont(last_price, 0.5) FROM r2)) AS last_price) FROM r2),
r3 AS (SELECT * FROM f3 WHERE last_price IS NOT NULL AND last_price >= 800000 AND last_price <= 50000000),
r4 AS (SELECT * FROM r3 WHERE total_area IS NOT NULL AND total_area >= 23 AND total_area <= 260),
r5 AS (SELECT * FROM r4 WHERE rooms IS NOT NULL AND rooms <= 6),
f6 AS (SELECT * REPLACE (coalesce(floors_total, (SELECT quantile_cont(floors_total, 0.5) FROM r5)) AS floors_total) FROM r5),
r6 AS (SELECT * FROM f6 WHERE floors_total IS NOT NULL AND floors_total <= 27),
f7 AS (SELECT * REPLACE (coalesce(living_area, (SELECT quantile_cont(living_area, 0.5) FROM r6)) AS living_area) FROM r6),
r7 AS (SELECT * FROM f7 WHERE living_area IS NOT NULL AND living_area >= 12 AND living_area <= 180),
f8 AS (SELECT * REPLACE (coalesce(kitchen_area, (SELECT quantile_cont(kitchen_area, 0.5) FROM r7)) AS kitchen_area) FROM r7),
r8 AS (SELECT * FROM f8 WHERE kitchen_area IS NOT NULL AND kitchen_area >= 5 AND kitchen_area <= 38),
r9 AS (SELECT * FROM r8 WHERE days_exposition IS NULL OR (days_exposition <= 1095)),
c AS (
  SELECT 1 AS rule, 'ceiling_height' AS "column", (SELECT count(*) FROM r0) AS rows_in, (SELECT count(*) FROM r1) AS rows_out
  UNION ALL SELECT 2 AS rule, 'total_images' AS "column", (SELECT count(*) FROM r1) AS rows_in, (SELECT count(*) FROM r2) AS rows_out
  UNION ALL SELECT 3 AS rule, 'last_price' AS "column", (SELECT count(*) FROM r2) AS rows_in, (SELECT count(*) FROM r3) AS rows_out
  UNION ALL SELECT 4 AS rule, 'total_area' AS "column", (SELECT count(*) FROM r3) AS rows_in, (SELECT count(*) FROM r4) AS rows_out
  UNION ALL SELECT 5 AS rule, 'rooms' AS "column", (SELECT count(*) FROM r4) AS rows_in, (SELECT count(*) FROM r5) AS rows_out
  UNION ALL SELECT 6 AS rule, 'floors_total' AS "column", (SELECT count(*) FROM r5) AS rows_in, (SELECT count(*) FROM r6) AS rows_out
  UNION ALL SELECT 7 AS rule, 'living_area' AS "column", (SELECT count(*) FROM r6) AS rows_in, (SELECT count(*) FROM r7) AS rows_out
  UNION ALL SELECT 8 AS rule, 'kitchen_area' AS "column", (SELECT count(*) FROM r7) AS rows_in, (SELECT count(*) FROM r8) AS rows_out
  UNION ALL SELECT 9 AS rule, 'days_exposition' AS "column", (SELECT count(*) FROM r8) AS rows_in, (SELECT count(*) FROM r9) AS rows_out)
SELECT CAST(rule AS INTEGER) AS rule, "column", rows_in, rows_out, rows_in - rows_out AS lost,
       100.0 * (rows_in - rows_out) / (SELECT count(*) FROM listings) AS lost_pct FROM c
