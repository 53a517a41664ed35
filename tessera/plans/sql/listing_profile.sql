-- Non-null and null counts and percent missing per raw listing column.
WITH u AS (
  SELECT 'total_images' AS "column", count(*) FILTER (WHERE NOT (total_images IS NULL)) AS non_null, count(*) FILTER (WHERE total_images IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'last_price' AS "column", count(*) FILTER (WHERE NOT (last_price IS NULL OR isnan(last_price))) AS non_null, count(*) FILTER (WHERE last_price IS NULL OR isnan(last_price)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'total_area' AS "column", count(*) FILTER (WHERE NOT (total_area IS NULL OR isnan(total_area))) AS non_null, count(*) FILTER (WHERE total_area IS NULL OR isnan(total_area)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'first_day_exposition' AS "column", count(*) FILTER (WHERE NOT (first_day_exposition IS NULL)) AS non_null, count(*) FILTER (WHERE first_day_exposition IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'rooms' AS "column", count(*) FILTER (WHERE NOT (rooms IS NULL)) AS non_null, count(*) FILTER (WHERE rooms IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'ceiling_height' AS "column", count(*) FILTER (WHERE NOT (ceiling_height IS NULL OR isnan(ceiling_height))) AS non_null, count(*) FILTER (WHERE ceiling_height IS NULL OR isnan(ceiling_height)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'floors_total' AS "column", count(*) FILTER (WHERE NOT (floors_total IS NULL OR isnan(floors_total))) AS non_null, count(*) FILTER (WHERE floors_total IS NULL OR isnan(floors_total)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'living_area' AS "column", count(*) FILTER (WHERE NOT (living_area IS NULL OR isnan(living_area))) AS non_null, count(*) FILTER (WHERE living_area IS NULL OR isnan(living_area)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'floor' AS "column", count(*) FILTER (WHERE NOT (floor IS NULL)) AS non_null, count(*) FILTER (WHERE floor IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'is_apartment' AS "column", count(*) FILTER (WHERE NOT (is_apartment IS NULL)) AS non_null, count(*) FILTER (WHERE is_apartment IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'studio' AS "column", count(*) FILTER (WHERE NOT (studio IS NULL)) AS non_null, count(*) FILTER (WHERE studio IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'open_plan' AS "column", count(*) FILTER (WHERE NOT (open_plan IS NULL)) AS non_null, count(*) FILTER (WHERE open_plan IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'kitchen_area' AS "column", count(*) FILTER (WHERE NOT (kitchen_area IS NULL OR isnan(kitchen_area))) AS non_null, count(*) FILTER (WHERE kitchen_area IS NULL OR isnan(kitchen_area)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'balcony' AS "column", count(*) FILTER (WHERE NOT (balcony IS NULL OR isnan(balcony))) AS non_null, count(*) FILTER (WHERE balcony IS NULL OR isnan(balcony)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'locality_name' AS "column", count(*) FILTER (WHERE NOT (locality_name IS NULL)) AS non_null, count(*) FILTER (WHERE locality_name IS NULL) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'airports_nearest' AS "column", count(*) FILTER (WHERE NOT (airports_nearest IS NULL OR isnan(airports_nearest))) AS non_null, count(*) FILTER (WHERE airports_nearest IS NULL OR isnan(airports_nearest)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'cityCenters_nearest' AS "column", count(*) FILTER (WHERE NOT (cityCenters_nearest IS NULL OR isnan(cityCenters_nearest))) AS non_null, count(*) FILTER (WHERE cityCenters_nearest IS NULL OR isnan(cityCenters_nearest)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'parks_around3000' AS "column", count(*) FILTER (WHERE NOT (parks_around3000 IS NULL OR isnan(parks_around3000))) AS non_null, count(*) FILTER (WHERE parks_around3000 IS NULL OR isnan(parks_around3000)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'parks_nearest' AS "column", count(*) FILTER (WHERE NOT (parks_nearest IS NULL OR isnan(parks_nearest))) AS non_null, count(*) FILTER (WHERE parks_nearest IS NULL OR isnan(parks_nearest)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'ponds_around3000' AS "column", count(*) FILTER (WHERE NOT (ponds_around3000 IS NULL OR isnan(ponds_around3000))) AS non_null, count(*) FILTER (WHERE ponds_around3000 IS NULL OR isnan(ponds_around3000)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'ponds_nearest' AS "column", count(*) FILTER (WHERE NOT (ponds_nearest IS NULL OR isnan(ponds_nearest))) AS non_null, count(*) FILTER (WHERE ponds_nearest IS NULL OR isnan(ponds_nearest)) AS nulls, count(*) AS rows FROM listings
  UNION ALL SELECT 'days_exposition' AS "column", count(*) FILTER (WHERE NOT (days_exposition IS NULL OR isnan(days_exposition))) AS non_null, count(*) FILTER (WHERE days_exposition IS NULL OR isnan(days_exposition)) AS nulls, count(*) AS rows FROM listings)
SELECT "column", non_null, nulls, rows, 100.0 * nulls / rows AS null_pct FROM u
