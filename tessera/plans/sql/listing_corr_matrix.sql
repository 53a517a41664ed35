-- Pearson r for every pair of numeric raw listing columns.
SELECT 'airports_nearest' AS x, 'balcony' AS y, regr_count(balcony, airports_nearest) AS pairs, CASE WHEN regr_count(balcony, airports_nearest) >= 2 AND regr_sxx(balcony, airports_nearest) > 0 AND regr_syy(balcony, airports_nearest) > 0 THEN regr_sxy(balcony, airports_nearest) / sqrt(regr_sxx(balcony, airports_nearest) * regr_syy(balcony, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'ceiling_height' AS y, regr_count(ceiling_height, airports_nearest) AS pairs, CASE WHEN regr_count(ceiling_height, airports_nearest) >= 2 AND regr_sxx(ceiling_height, airports_nearest) > 0 AND regr_syy(ceiling_height, airports_nearest) > 0 THEN regr_sxy(ceiling_height, airports_nearest) / sqrt(regr_sxx(ceiling_height, airports_nearest) * regr_syy(ceiling_height, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'cityCenters_nearest' AS y, regr_count(cityCenters_nearest, airports_nearest) AS pairs, CASE WHEN regr_count(cityCenters_nearest, airports_nearest) >= 2 AND regr_sxx(cityCenters_nearest, airports_nearest) > 0 AND regr_syy(cityCenters_nearest, airports_nearest) > 0 THEN regr_sxy(cityCenters_nearest, airports_nearest) / sqrt(regr_sxx(cityCenters_nearest, airports_nearest) * regr_syy(cityCenters_nearest, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'days_exposition' AS y, regr_count(days_exposition, airports_nearest) AS pairs, CASE WHEN regr_count(days_exposition, airports_nearest) >= 2 AND regr_sxx(days_exposition, airports_nearest) > 0 AND regr_syy(days_exposition, airports_nearest) > 0 THEN regr_sxy(days_exposition, airports_nearest) / sqrt(regr_sxx(days_exposition, airports_nearest) * regr_syy(days_exposition, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'floor' AS y, regr_count(floor, airports_nearest) AS pairs, CASE WHEN regr_count(floor, airports_nearest) >= 2 AND regr_sxx(floor, airports_nearest) > 0 AND regr_syy(floor, airports_nearest) > 0 THEN regr_sxy(floor, airports_nearest) / sqrt(regr_sxx(floor, airports_nearest) * regr_syy(floor, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'floors_total' AS y, regr_count(floors_total, airports_nearest) AS pairs, CASE WHEN regr_count(floors_total, airports_nearest) >= 2 AND regr_sxx(floors_total, airports_nearest) > 0 AND regr_syy(floors_total, airports_nearest) > 0 THEN regr_sxy(floors_total, airports_nearest) / sqrt(regr_sxx(floors_total, airports_nearest) * regr_syy(floors_total, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, airports_nearest) AS pairs, CASE WHEN regr_count(kitchen_area, airports_nearest) >= 2 AND regr_sxx(kitchen_area, airports_nearest) > 0 AND regr_syy(kitchen_area, airports_nearest) > 0 THEN regr_sxy(kitchen_area, airports_nearest) / sqrt(regr_sxx(kitchen_area, airports_nearest) * regr_syy(kitchen_area, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'last_price' AS y, regr_count(last_price, airports_nearest) AS pairs, CASE WHEN regr_count(last_price, airports_nearest) >= 2 AND regr_sxx(last_price, airports_nearest) > 0 AND regr_syy(last_price, airports_nearest) > 0 THEN regr_sxy(last_price, airports_nearest) / sqrt(regr_sxx(last_price, airports_nearest) * regr_syy(last_price, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'living_area' AS y, regr_count(living_area, airports_nearest) AS pairs, CASE WHEN regr_count(living_area, airports_nearest) >= 2 AND regr_sxx(living_area, airports_nearest) > 0 AND regr_syy(living_area, airports_nearest) > 0 THEN regr_sxy(living_area, airports_nearest) / sqrt(regr_sxx(living_area, airports_nearest) * regr_syy(living_area, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, airports_nearest) AS pairs, CASE WHEN regr_count(parks_around3000, airports_nearest) >= 2 AND regr_sxx(parks_around3000, airports_nearest) > 0 AND regr_syy(parks_around3000, airports_nearest) > 0 THEN regr_sxy(parks_around3000, airports_nearest) / sqrt(regr_sxx(parks_around3000, airports_nearest) * regr_syy(parks_around3000, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, airports_nearest) AS pairs, CASE WHEN regr_count(parks_nearest, airports_nearest) >= 2 AND regr_sxx(parks_nearest, airports_nearest) > 0 AND regr_syy(parks_nearest, airports_nearest) > 0 THEN regr_sxy(parks_nearest, airports_nearest) / sqrt(regr_sxx(parks_nearest, airports_nearest) * regr_syy(parks_nearest, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, airports_nearest) AS pairs, CASE WHEN regr_count(ponds_around3000, airports_nearest) >= 2 AND regr_sxx(ponds_around3000, airports_nearest) > 0 AND regr_syy(ponds_around3000, airports_nearest) > 0 THEN regr_sxy(ponds_around3000, airports_nearest) / sqrt(regr_sxx(ponds_around3000, airports_nearest) * regr_syy(ponds_around3000, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, airports_nearest) AS pairs, CASE WHEN regr_count(ponds_nearest, airports_nearest) >= 2 AND regr_sxx(ponds_nearest, airports_nearest) > 0 AND regr_syy(ponds_nearest, airports_nearest) > 0 THEN regr_sxy(ponds_nearest, airports_nearest) / sqrt(regr_sxx(ponds_nearest, airports_nearest) * regr_syy(ponds_nearest, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'rooms' AS y, regr_count(rooms, airports_nearest) AS pairs, CASE WHEN regr_count(rooms, airports_nearest) >= 2 AND regr_sxx(rooms, airports_nearest) > 0 AND regr_syy(rooms, airports_nearest) > 0 THEN regr_sxy(rooms, airports_nearest) / sqrt(regr_sxx(rooms, airports_nearest) * regr_syy(rooms, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'total_area' AS y, regr_count(total_area, airports_nearest) AS pairs, CASE WHEN regr_count(total_area, airports_nearest) >= 2 AND regr_sxx(total_area, airports_nearest) > 0 AND regr_syy(total_area, airports_nearest) > 0 THEN regr_sxy(total_area, airports_nearest) / sqrt(regr_sxx(total_area, airports_nearest) * regr_syy(total_area, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'airports_nearest' AS x, 'total_images' AS y, regr_count(total_images, airports_nearest) AS pairs, CASE WHEN regr_count(total_images, airports_nearest) >= 2 AND regr_sxx(total_images, airports_nearest) > 0 AND regr_syy(total_images, airports_nearest) > 0 THEN regr_sxy(total_images, airports_nearest) / sqrt(regr_sxx(total_images, airports_nearest) * regr_syy(total_images, airports_nearest)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'ceiling_height' AS y, regr_count(ceiling_height, balcony) AS pairs, CASE WHEN regr_count(ceiling_height, balcony) >= 2 AND regr_sxx(ceiling_height, balcony) > 0 AND regr_syy(ceiling_height, balcony) > 0 THEN regr_sxy(ceiling_height, balcony) / sqrt(regr_sxx(ceiling_height, balcony) * regr_syy(ceiling_height, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'cityCenters_nearest' AS y, regr_count(cityCenters_nearest, balcony) AS pairs, CASE WHEN regr_count(cityCenters_nearest, balcony) >= 2 AND regr_sxx(cityCenters_nearest, balcony) > 0 AND regr_syy(cityCenters_nearest, balcony) > 0 THEN regr_sxy(cityCenters_nearest, balcony) / sqrt(regr_sxx(cityCenters_nearest, balcony) * regr_syy(cityCenters_nearest, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'days_exposition' AS y, regr_count(days_exposition, balcony) AS pairs, CASE WHEN regr_count(days_exposition, balcony) >= 2 AND regr_sxx(days_exposition, balcony) > 0 AND regr_syy(days_exposition, balcony) > 0 THEN regr_sxy(days_exposition, balcony) / sqrt(regr_sxx(days_exposition, balcony) * regr_syy(days_exposition, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'floor' AS y, regr_count(floor, balcony) AS pairs, CASE WHEN regr_count(floor, balcony) >= 2 AND regr_sxx(floor, balcony) > 0 AND regr_syy(floor, balcony) > 0 THEN regr_sxy(floor, balcony) / sqrt(regr_sxx(floor, balcony) * regr_syy(floor, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'floors_total' AS y, regr_count(floors_total, balcony) AS pairs, CASE WHEN regr_count(floors_total, balcony) >= 2 AND regr_sxx(floors_total, balcony) > 0 AND regr_syy(floors_total, balcony) > 0 THEN regr_sxy(floors_total, balcony) / sqrt(regr_sxx(floors_total, balcony) * regr_syy(floors_total, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, balcony) AS pairs, CASE WHEN regr_count(kitchen_area, balcony) >= 2 AND regr_sxx(kitchen_area, balcony) > 0 AND regr_syy(kitchen_area, balcony) > 0 THEN regr_sxy(kitchen_area, balcony) / sqrt(regr_sxx(kitchen_area, balcony) * regr_syy(kitchen_area, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'last_price' AS y, regr_count(last_price, balcony) AS pairs, CASE WHEN regr_count(last_price, balcony) >= 2 AND regr_sxx(last_price, balcony) > 0 AND regr_syy(last_price, balcony) > 0 THEN regr_sxy(last_price, balcony) / sqrt(regr_sxx(last_price, balcony) * regr_syy(last_price, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'living_area' AS y, regr_count(living_area, balcony) AS pairs, CASE WHEN regr_count(living_area, balcony) >= 2 AND regr_sxx(living_area, balcony) > 0 AND regr_syy(living_area, balcony) > 0 THEN regr_sxy(living_area, balcony) / sqrt(regr_sxx(living_area, balcony) * regr_syy(living_area, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, balcony) AS pairs, CASE WHEN regr_count(parks_around3000, balcony) >= 2 AND regr_sxx(parks_around3000, balcony) > 0 AND regr_syy(parks_around3000, balcony) > 0 THEN regr_sxy(parks_around3000, balcony) / sqrt(regr_sxx(parks_around3000, balcony) * regr_syy(parks_around3000, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, balcony) AS pairs, CASE WHEN regr_count(parks_nearest, balcony) >= 2 AND regr_sxx(parks_nearest, balcony) > 0 AND regr_syy(parks_nearest, balcony) > 0 THEN regr_sxy(parks_nearest, balcony) / sqrt(regr_sxx(parks_nearest, balcony) * regr_syy(parks_nearest, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, balcony) AS pairs, CASE WHEN regr_count(ponds_around3000, balcony) >= 2 AND regr_sxx(ponds_around3000, balcony) > 0 AND regr_syy(ponds_around3000, balcony) > 0 THEN regr_sxy(ponds_around3000, balcony) / sqrt(regr_sxx(ponds_around3000, balcony) * regr_syy(ponds_around3000, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, balcony) AS pairs, CASE WHEN regr_count(ponds_nearest, balcony) >= 2 AND regr_sxx(ponds_nearest, balcony) > 0 AND regr_syy(ponds_nearest, balcony) > 0 THEN regr_sxy(ponds_nearest, balcony) / sqrt(regr_sxx(ponds_nearest, balcony) * regr_syy(ponds_nearest, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'rooms' AS y, regr_count(rooms, balcony) AS pairs, CASE WHEN regr_count(rooms, balcony) >= 2 AND regr_sxx(rooms, balcony) > 0 AND regr_syy(rooms, balcony) > 0 THEN regr_sxy(rooms, balcony) / sqrt(regr_sxx(rooms, balcony) * regr_syy(rooms, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'total_area' AS y, regr_count(total_area, balcony) AS pairs, CASE WHEN regr_count(total_area, balcony) >= 2 AND regr_sxx(total_area, balcony) > 0 AND regr_syy(total_area, balcony) > 0 THEN regr_sxy(total_area, balcony) / sqrt(regr_sxx(total_area, balcony) * regr_syy(total_area, balcony)) END AS r FROM listings
UNION ALL SELECT 'balcony' AS x, 'total_images' AS y, regr_count(total_images, balcony) AS pairs, CASE WHEN regr_count(total_images, balcony) >= 2 AND regr_sxx(total_images, balcony) > 0 AND regr_syy(total_images, balcony) > 0 THEN regr_sxy(total_images, balcony) / sqrt(regr_sxx(total_images, balcony) * regr_syy(total_images, balcony)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'cityCenters_nearest' AS y, regr_count(cityCenters_nearest, ceiling_height) AS pairs, CASE WHEN regr_count(cityCenters_nearest, ceiling_height) >= 2 AND regr_sxx(cityCenters_nearest, ceiling_height) > 0 AND regr_syy(cityCenters_nearest, ceiling_height) > 0 THEN regr_sxy(cityCenters_nearest, ceiling_height) / sqrt(regr_sxx(cityCenters_nearest, ceiling_height) * regr_syy(cityCenters_nearest, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'days_exposition' AS y, regr_count(days_exposition, ceiling_height) AS pairs, CASE WHEN regr_count(days_exposition, ceiling_height) >= 2 AND regr_sxx(days_exposition, ceiling_height) > 0 AND regr_syy(days_exposition, ceiling_height) > 0 THEN regr_sxy(days_exposition, ceiling_height) / sqrt(regr_sxx(days_exposition, ceiling_height) * regr_syy(days_exposition, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'floor' AS y, regr_count(floor, ceiling_height) AS pairs, CASE WHEN regr_count(floor, ceiling_height) >= 2 AND regr_sxx(floor, ceiling_height) > 0 AND regr_syy(floor, ceiling_height) > 0 THEN regr_sxy(floor, ceiling_height) / sqrt(regr_sxx(floor, ceiling_height) * regr_syy(floor, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'floors_total' AS y, regr_count(floors_total, ceiling_height) AS pairs, CASE WHEN regr_count(floors_total, ceiling_height) >= 2 AND regr_sxx(floors_total, ceiling_height) > 0 AND regr_syy(floors_total, ceiling_height) > 0 THEN regr_sxy(floors_total, ceiling_height) / sqrt(regr_sxx(floors_total, ceiling_height) * regr_syy(floors_total, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, ceiling_height) AS pairs, CASE WHEN regr_count(kitchen_area, ceiling_height) >= 2 AND regr_sxx(kitchen_area, ceiling_height) > 0 AND regr_syy(kitchen_area, ceiling_height) > 0 THEN regr_sxy(kitchen_area, ceiling_height) / sqrt(regr_sxx(kitchen_area, ceiling_height) * regr_syy(kitchen_area, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'last_price' AS y, regr_count(last_price, ceiling_height) AS pairs, CASE WHEN regr_count(last_price, ceiling_height) >= 2 AND regr_sxx(last_price, ceiling_height) > 0 AND regr_syy(last_price, ceiling_height) > 0 THEN regr_sxy(last_price, ceiling_height) / sqrt(regr_sxx(last_price, ceiling_height) * regr_syy(last_price, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'living_area' AS y, regr_count(living_area, ceiling_height) AS pairs, CASE WHEN regr_count(living_area, ceiling_height) >= 2 AND regr_sxx(living_area, ceiling_height) > 0 AND regr_syy(living_area, ceiling_height) > 0 THEN regr_sxy(living_area, ceiling_height) / sqrt(regr_sxx(living_area, ceiling_height) * regr_syy(living_area, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, ceiling_height) AS pairs, CASE WHEN regr_count(parks_around3000, ceiling_height) >= 2 AND regr_sxx(parks_around3000, ceiling_height) > 0 AND regr_syy(parks_around3000, ceiling_height) > 0 THEN regr_sxy(parks_around3000, ceiling_height) / sqrt(regr_sxx(parks_around3000, ceiling_height) * regr_syy(parks_around3000, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, ceiling_height) AS pairs, CASE WHEN regr_count(parks_nearest, ceiling_height) >= 2 AND regr_sxx(parks_nearest, ceiling_height) > 0 AND regr_syy(parks_nearest, ceiling_height) > 0 THEN regr_sxy(parks_nearest, ceiling_height) / sqrt(regr_sxx(parks_nearest, ceiling_height) * regr_syy(parks_nearest, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, ceiling_height) AS pairs, CASE WHEN regr_count(ponds_around3000, ceiling_height) >= 2 AND regr_sxx(ponds_around3000, ceiling_height) > 0 AND regr_syy(ponds_around3000, ceiling_height) > 0 THEN regr_sxy(ponds_around3000, ceiling_height) / sqrt(regr_sxx(ponds_around3000, ceiling_height) * regr_syy(ponds_around3000, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, ceiling_height) AS pairs, CASE WHEN regr_count(ponds_nearest, ceiling_height) >= 2 AND regr_sxx(ponds_nearest, ceiling_height) > 0 AND regr_syy(ponds_nearest, ceiling_height) > 0 THEN regr_sxy(ponds_nearest, ceiling_height) / sqrt(regr_sxx(ponds_nearest, ceiling_height) * regr_syy(ponds_nearest, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'rooms' AS y, regr_count(rooms, ceiling_height) AS pairs, CASE WHEN regr_count(rooms, ceiling_height) >= 2 AND regr_sxx(rooms, ceiling_height) > 0 AND regr_syy(rooms, ceiling_height) > 0 THEN regr_sxy(rooms, ceiling_height) / sqrt(regr_sxx(rooms, ceiling_height) * regr_syy(rooms, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'total_area' AS y, regr_count(total_area, ceiling_height) AS pairs, CASE WHEN regr_count(total_area, ceiling_height) >= 2 AND regr_sxx(total_area, ceiling_height) > 0 AND regr_syy(total_area, ceiling_height) > 0 THEN regr_sxy(total_area, ceiling_height) / sqrt(regr_sxx(total_area, ceiling_height) * regr_syy(total_area, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'ceiling_height' AS x, 'total_images' AS y, regr_count(total_images, ceiling_height) AS pairs, CASE WHEN regr_count(total_images, ceiling_height) >= 2 AND regr_sxx(total_images, ceiling_height) > 0 AND regr_syy(total_images, ceiling_height) > 0 THEN regr_sxy(total_images, ceiling_height) / sqrt(regr_sxx(total_images, ceiling_height) * regr_syy(total_images, ceiling_height)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'days_exposition' AS y, regr_count(days_exposition, cityCenters_nearest) AS pairs, CASE WHEN regr_count(days_exposition, cityCenters_nearest) >= 2 AND regr_sxx(days_exposition, cityCenters_nearest) > 0 AND regr_syy(days_exposition, cityCenters_nearest) > 0 THEN regr_sxy(days_exposition, cityCenters_nearest) / sqrt(regr_sxx(days_exposition, cityCenters_nearest) * regr_syy(days_exposition, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'floor' AS y, regr_count(floor, cityCenters_nearest) AS pairs, CASE WHEN regr_count(floor, cityCenters_nearest) >= 2 AND regr_sxx(floor, cityCenters_nearest) > 0 AND regr_syy(floor, cityCenters_nearest) > 0 THEN regr_sxy(floor, cityCenters_nearest) / sqrt(regr_sxx(floor, cityCenters_nearest) * regr_syy(floor, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'floors_total' AS y, regr_count(floors_total, cityCenters_nearest) AS pairs, CASE WHEN regr_count(floors_total, cityCenters_nearest) >= 2 AND regr_sxx(floors_total, cityCenters_nearest) > 0 AND regr_syy(floors_total, cityCenters_nearest) > 0 THEN regr_sxy(floors_total, cityCenters_nearest) / sqrt(regr_sxx(floors_total, cityCenters_nearest) * regr_syy(floors_total, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, cityCenters_nearest) AS pairs, CASE WHEN regr_count(kitchen_area, cityCenters_nearest) >= 2 AND regr_sxx(kitchen_area, cityCenters_nearest) > 0 AND regr_syy(kitchen_area, cityCenters_nearest) > 0 THEN regr_sxy(kitchen_area, cityCenters_nearest) / sqrt(regr_sxx(kitchen_area, cityCenters_nearest) * regr_syy(kitchen_area, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'last_price' AS y, regr_count(last_price, cityCenters_nearest) AS pairs, CASE WHEN regr_count(last_price, cityCenters_nearest) >= 2 AND regr_sxx(last_price, cityCenters_nearest) > 0 AND regr_syy(last_price, cityCenters_nearest) > 0 THEN regr_sxy(last_price, cityCenters_nearest) / sqrt(regr_sxx(last_price, cityCenters_nearest) * regr_syy(last_price, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'living_area' AS y, regr_count(living_area, cityCenters_nearest) AS pairs, CASE WHEN regr_count(living_area, cityCenters_nearest) >= 2 AND regr_sxx(living_area, cityCenters_nearest) > 0 AND regr_syy(living_area, cityCenters_nearest) > 0 THEN regr_sxy(living_area, cityCenters_nearest) / sqrt(regr_sxx(living_area, cityCenters_nearest) * regr_syy(living_area, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, cityCenters_nearest) AS pairs, CASE WHEN regr_count(parks_around3000, cityCenters_nearest) >= 2 AND regr_sxx(parks_around3000, cityCenters_nearest) > 0 AND regr_syy(parks_around3000, cityCenters_nearest) > 0 THEN regr_sxy(parks_around3000, cityCenters_nearest) / sqrt(regr_sxx(parks_around3000, cityCenters_nearest) * regr_syy(parks_around3000, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, cityCenters_nearest) AS pairs, CASE WHEN regr_count(parks_nearest, cityCenters_nearest) >= 2 AND regr_sxx(parks_nearest, cityCenters_nearest) > 0 AND regr_syy(parks_nearest, cityCenters_nearest) > 0 THEN regr_sxy(parks_nearest, cityCenters_nearest) / sqrt(regr_sxx(parks_nearest, cityCenters_nearest) * regr_syy(parks_nearest, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, cityCenters_nearest) AS pairs, CASE WHEN regr_count(ponds_around3000, cityCenters_nearest) >= 2 AND regr_sxx(ponds_around3000, cityCenters_nearest) > 0 AND regr_syy(ponds_around3000, cityCenters_nearest) > 0 THEN regr_sxy(ponds_around3000, cityCenters_nearest) / sqrt(regr_sxx(ponds_around3000, cityCenters_nearest) * regr_syy(ponds_around3000, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, cityCenters_nearest) AS pairs, CASE WHEN regr_count(ponds_nearest, cityCenters_nearest) >= 2 AND regr_sxx(ponds_nearest, cityCenters_nearest) > 0 AND regr_syy(ponds_nearest, cityCenters_nearest) > 0 THEN regr_sxy(ponds_nearest, cityCenters_nearest) / sqrt(regr_sxx(ponds_nearest, cityCenters_nearest) * regr_syy(ponds_nearest, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'rooms' AS y, regr_count(rooms, cityCenters_nearest) AS pairs, CASE WHEN regr_count(rooms, cityCenters_nearest) >= 2 AND regr_sxx(rooms, cityCenters_nearest) > 0 AND regr_syy(rooms, cityCenters_nearest) > 0 THEN regr_sxy(rooms, cityCenters_nearest) / sqrt(regr_sxx(rooms, cityCenters_nearest) * regr_syy(rooms, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'total_area' AS y, regr_count(total_area, cityCenters_nearest) AS pairs, CASE WHEN regr_count(total_area, cityCenters_nearest) >= 2 AND regr_sxx(total_area, cityCenters_nearest) > 0 AND regr_syy(total_area, cityCenters_nearest) > 0 THEN regr_sxy(total_area, cityCenters_nearest) / sqrt(regr_sxx(total_area, cityCenters_nearest) * regr_syy(total_area, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'cityCenters_nearest' AS x, 'total_images' AS y, regr_count(total_images, cityCenters_nearest) AS pairs, CASE WHEN regr_count(total_images, cityCenters_nearest) >= 2 AND regr_sxx(total_images, cityCenters_nearest) > 0 AND regr_syy(total_images, cityCenters_nearest) > 0 THEN regr_sxy(total_images, cityCenters_nearest) / sqrt(regr_sxx(total_images, cityCenters_nearest) * regr_syy(total_images, cityCenters_nearest)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'floor' AS y, regr_count(floor, days_exposition) AS pairs, CASE WHEN regr_count(floor, days_exposition) >= 2 AND regr_sxx(floor, days_exposition) > 0 AND regr_syy(floor, days_exposition) > 0 THEN regr_sxy(floor, days_exposition) / sqrt(regr_sxx(floor, days_exposition) * regr_syy(floor, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'floors_total' AS y, regr_count(floors_total, days_exposition) AS pairs, CASE WHEN regr_count(floors_total, days_exposition) >= 2 AND regr_sxx(floors_total, days_exposition) > 0 AND regr_syy(floors_total, days_exposition) > 0 THEN regr_sxy(floors_total, days_exposition) / sqrt(regr_sxx(floors_total, days_exposition) * regr_syy(floors_total, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, days_exposition) AS pairs, CASE WHEN regr_count(kitchen_area, days_exposition) >= 2 AND regr_sxx(kitchen_area, days_exposition) > 0 AND regr_syy(kitchen_area, days_exposition) > 0 THEN regr_sxy(kitchen_area, days_exposition) / sqrt(regr_sxx(kitchen_area, days_exposition) * regr_syy(kitchen_area, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'last_price' AS y, regr_count(last_price, days_exposition) AS pairs, CASE WHEN regr_count(last_price, days_exposition) >= 2 AND regr_sxx(last_price, days_exposition) > 0 AND regr_syy(last_price, days_exposition) > 0 THEN regr_sxy(last_price, days_exposition) / sqrt(regr_sxx(last_price, days_exposition) * regr_syy(last_price, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'living_area' AS y, regr_count(living_area, days_exposition) AS pairs, CASE WHEN regr_count(living_area, days_exposition) >= 2 AND regr_sxx(living_area, days_exposition) > 0 AND regr_syy(living_area, days_exposition) > 0 THEN regr_sxy(living_area, days_exposition) / sqrt(regr_sxx(living_area, days_exposition) * regr_syy(living_area, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, days_exposition) AS pairs, CASE WHEN regr_count(parks_around3000, days_exposition) >= 2 AND regr_sxx(parks_around3000, days_exposition) > 0 AND regr_syy(parks_around3000, days_exposition) > 0 THEN regr_sxy(parks_around3000, days_exposition) / sqrt(regr_sxx(parks_around3000, days_exposition) * regr_syy(parks_around3000, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, days_exposition) AS pairs, CASE WHEN regr_count(parks_nearest, days_exposition) >= 2 AND regr_sxx(parks_nearest, days_exposition) > 0 AND regr_syy(parks_nearest, days_exposition) > 0 THEN regr_sxy(parks_nearest, days_exposition) / sqrt(regr_sxx(parks_nearest, days_exposition) * regr_syy(parks_nearest, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, days_exposition) AS pairs, CASE WHEN regr_count(ponds_around3000, days_exposition) >= 2 AND regr_sxx(ponds_around3000, days_exposition) > 0 AND regr_syy(ponds_around3000, days_exposition) > 0 THEN regr_sxy(ponds_around3000, days_exposition) / sqrt(regr_sxx(ponds_around3000, days_exposition) * regr_syy(ponds_around3000, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, days_exposition) AS pairs, CASE WHEN regr_count(ponds_nearest, days_exposition) >= 2 AND regr_sxx(ponds_nearest, days_exposition) > 0 AND regr_syy(ponds_nearest, days_exposition) > 0 THEN regr_sxy(ponds_nearest, days_exposition) / sqrt(regr_sxx(ponds_nearest, days_exposition) * regr_syy(ponds_nearest, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'rooms' AS y, regr_count(rooms, days_exposition) AS pairs, CASE WHEN regr_count(rooms, days_exposition) >= 2 AND regr_sxx(rooms, days_exposition) > 0 AND regr_syy(rooms, days_exposition) > 0 THEN regr_sxy(rooms, days_exposition) / sqrt(regr_sxx(rooms, days_exposition) * regr_syy(rooms, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'total_area' AS y, regr_count(total_area, days_exposition) AS pairs, CASE WHEN regr_count(total_area, days_exposition) >= 2 AND regr_sxx(total_area, days_exposition) > 0 AND regr_syy(total_area, days_exposition) > 0 THEN regr_sxy(total_area, days_exposition) / sqrt(regr_sxx(total_area, days_exposition) * regr_syy(total_area, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'days_exposition' AS x, 'total_images' AS y, regr_count(total_images, days_exposition) AS pairs, CASE WHEN regr_count(total_images, days_exposition) >= 2 AND regr_sxx(total_images, days_exposition) > 0 AND regr_syy(total_images, days_exposition) > 0 THEN regr_sxy(total_images, days_exposition) / sqrt(regr_sxx(total_images, days_exposition) * regr_syy(total_images, days_exposition)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'floors_total' AS y, regr_count(floors_total, floor) AS pairs, CASE WHEN regr_count(floors_total, floor) >= 2 AND regr_sxx(floors_total, floor) > 0 AND regr_syy(floors_total, floor) > 0 THEN regr_sxy(floors_total, floor) / sqrt(regr_sxx(floors_total, floor) * regr_syy(floors_total, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, floor) AS pairs, CASE WHEN regr_count(kitchen_area, floor) >= 2 AND regr_sxx(kitchen_area, floor) > 0 AND regr_syy(kitchen_area, floor) > 0 THEN regr_sxy(kitchen_area, floor) / sqrt(regr_sxx(kitchen_area, floor) * regr_syy(kitchen_area, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'last_price' AS y, regr_count(last_price, floor) AS pairs, CASE WHEN regr_count(last_price, floor) >= 2 AND regr_sxx(last_price, floor) > 0 AND regr_syy(last_price, floor) > 0 THEN regr_sxy(last_price, floor) / sqrt(regr_sxx(last_price, floor) * regr_syy(last_price, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'living_area' AS y, regr_count(living_area, floor) AS pairs, CASE WHEN regr_count(living_area, floor) >= 2 AND regr_sxx(living_area, floor) > 0 AND regr_syy(living_area, floor) > 0 THEN regr_sxy(living_area, floor) / sqrt(regr_sxx(living_area, floor) * regr_syy(living_area, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, floor) AS pairs, CASE WHEN regr_count(parks_around3000, floor) >= 2 AND regr_sxx(parks_around3000, floor) > 0 AND regr_syy(parks_around3000, floor) > 0 THEN regr_sxy(parks_around3000, floor) / sqrt(regr_sxx(parks_around3000, floor) * regr_syy(parks_around3000, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, floor) AS pairs, CASE WHEN regr_count(parks_nearest, floor) >= 2 AND regr_sxx(parks_nearest, floor) > 0 AND regr_syy(parks_nearest, floor) > 0 THEN regr_sxy(parks_nearest, floor) / sqrt(regr_sxx(parks_nearest, floor) * regr_syy(parks_nearest, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, floor) AS pairs, CASE WHEN regr_count(ponds_around3000, floor) >= 2 AND regr_sxx(ponds_around3000, floor) > 0 AND regr_syy(ponds_around3000, floor) > 0 THEN regr_sxy(ponds_around3000, floor) / sqrt(regr_sxx(ponds_around3000, floor) * regr_syy(ponds_around3000, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, floor) AS pairs, CASE WHEN regr_count(ponds_nearest, floor) >= 2 AND regr_sxx(ponds_nearest, floor) > 0 AND regr_syy(ponds_nearest, floor) > 0 THEN regr_sxy(ponds_nearest, floor) / sqrt(regr_sxx(ponds_nearest, floor) * regr_syy(ponds_nearest, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'rooms' AS y, regr_count(rooms, floor) AS pairs, CASE WHEN regr_count(rooms, floor) >= 2 AND regr_sxx(rooms, floor) > 0 AND regr_syy(rooms, floor) > 0 THEN regr_sxy(rooms, floor) / sqrt(regr_sxx(rooms, floor) * regr_syy(rooms, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'total_area' AS y, regr_count(total_area, floor) AS pairs, CASE WHEN regr_count(total_area, floor) >= 2 AND regr_sxx(total_area, floor) > 0 AND regr_syy(total_area, floor) > 0 THEN regr_sxy(total_area, floor) / sqrt(regr_sxx(total_area, floor) * regr_syy(total_area, floor)) END AS r FROM listings
UNION ALL SELECT 'floor' AS x, 'total_images' AS y, regr_count(total_images, floor) AS pairs, CASE WHEN regr_count(total_images, floor) >= 2 AND regr_sxx(total_images, floor) > 0 AND regr_syy(total_images, floor) > 0 THEN regr_sxy(total_images, floor) / sqrt(regr_sxx(total_images, floor) * regr_syy(total_images, floor)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'kitchen_area' AS y, regr_count(kitchen_area, floors_total) AS pairs, CASE WHEN regr_count(kitchen_area, floors_total) >= 2 AND regr_sxx(kitchen_area, floors_total) > 0 AND regr_syy(kitchen_area, floors_total) > 0 THEN regr_sxy(kitchen_area, floors_total) / sqrt(regr_sxx(kitchen_area, floors_total) * regr_syy(kitchen_area, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'last_price' AS y, regr_count(last_price, floors_total) AS pairs, CASE WHEN regr_count(last_price, floors_total) >= 2 AND regr_sxx(last_price, floors_total) > 0 AND regr_syy(last_price, floors_total) > 0 THEN regr_sxy(last_price, floors_total) / sqrt(regr_sxx(last_price, floors_total) * regr_syy(last_price, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'living_area' AS y, regr_count(living_area, floors_total) AS pairs, CASE WHEN regr_count(living_area, floors_total) >= 2 AND regr_sxx(living_area, floors_total) > 0 AND regr_syy(living_area, floors_total) > 0 THEN regr_sxy(living_area, floors_total) / sqrt(regr_sxx(living_area, floors_total) * regr_syy(living_area, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, floors_total) AS pairs, CASE WHEN regr_count(parks_around3000, floors_total) >= 2 AND regr_sxx(parks_around3000, floors_total) > 0 AND regr_syy(parks_around3000, floors_total) > 0 THEN regr_sxy(parks_around3000, floors_total) / sqrt(regr_sxx(parks_around3000, floors_total) * regr_syy(parks_around3000, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, floors_total) AS pairs, CASE WHEN regr_count(parks_nearest, floors_total) >= 2 AND regr_sxx(parks_nearest, floors_total) > 0 AND regr_syy(parks_nearest, floors_total) > 0 THEN regr_sxy(parks_nearest, floors_total) / sqrt(regr_sxx(parks_nearest, floors_total) * regr_syy(parks_nearest, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, floors_total) AS pairs, CASE WHEN regr_count(ponds_around3000, floors_total) >= 2 AND regr_sxx(ponds_around3000, floors_total) > 0 AND regr_syy(ponds_around3000, floors_total) > 0 THEN regr_sxy(ponds_around3000, floors_total) / sqrt(regr_sxx(ponds_around3000, floors_total) * regr_syy(ponds_around3000, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, floors_total) AS pairs, CASE WHEN regr_count(ponds_nearest, floors_total) >= 2 AND regr_sxx(ponds_nearest, floors_total) > 0 AND regr_syy(ponds_nearest, floors_total) > 0 THEN regr_sxy(ponds_nearest, floors_total) / sqrt(regr_sxx(ponds_nearest, floors_total) * regr_syy(ponds_nearest, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'rooms' AS y, regr_count(rooms, floors_total) AS pairs, CASE WHEN regr_count(rooms, floors_total) >= 2 AND regr_sxx(rooms, floors_total) > 0 AND regr_syy(rooms, floors_total) > 0 THEN regr_sxy(rooms, floors_total) / sqrt(regr_sxx(rooms, floors_total) * regr_syy(rooms, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'total_area' AS y, regr_count(total_area, floors_total) AS pairs, CASE WHEN regr_count(total_area, floors_total) >= 2 AND regr_sxx(total_area, floors_total) > 0 AND regr_syy(total_area, floors_total) > 0 THEN regr_sxy(total_area, floors_total) / sqrt(regr_sxx(total_area, floors_total) * regr_syy(total_area, floors_total)) END AS r FROM listings
UNION ALL SELECT 'floors_total' AS x, 'total_images' AS y, regr_count(total_images, floors_total) AS pairs, CASE WHEN regr_count(total_images, floors_total) >= 2 AND regr_sxx(total_images, floors_total) > 0 AND regr_syy(total_images, floors_total) > 0 THEN regr_sxy(total_images, floors_total) / sqrt(regr_sxx(total_images, floors_total) * regr_syy(total_images, floors_total)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'last_price' AS y, regr_count(last_price, kitchen_area) AS pairs, CASE WHEN regr_count(last_price, kitchen_area) >= 2 AND regr_sxx(last_price, kitchen_area) > 0 AND regr_syy(last_price, kitchen_area) > 0 THEN regr_sxy(last_price, kitchen_area) / sqrt(regr_sxx(last_price, kitchen_area) * regr_syy(last_price, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'living_area' AS y, regr_count(living_area, kitchen_area) AS pairs, CASE WHEN regr_count(living_area, kitchen_area) >= 2 AND regr_sxx(living_area, kitchen_area) > 0 AND regr_syy(living_area, kitchen_area) > 0 THEN regr_sxy(living_area, kitchen_area) / sqrt(regr_sxx(living_area, kitchen_area) * regr_syy(living_area, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, kitchen_area) AS pairs, CASE WHEN regr_count(parks_around3000, kitchen_area) >= 2 AND regr_sxx(parks_around3000, kitchen_area) > 0 AND regr_syy(parks_around3000, kitchen_area) > 0 THEN regr_sxy(parks_around3000, kitchen_area) / sqrt(regr_sxx(parks_around3000, kitchen_area) * regr_syy(parks_around3000, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, kitchen_area) AS pairs, CASE WHEN regr_count(parks_nearest, kitchen_area) >= 2 AND regr_sxx(parks_nearest, kitchen_area) > 0 AND regr_syy(parks_nearest, kitchen_area) > 0 THEN regr_sxy(parks_nearest, kitchen_area) / sqrt(regr_sxx(parks_nearest, kitchen_area) * regr_syy(parks_nearest, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, kitchen_area) AS pairs, CASE WHEN regr_count(ponds_around3000, kitchen_area) >= 2 AND regr_sxx(ponds_around3000, kitchen_area) > 0 AND regr_syy(ponds_around3000, kitchen_area) > 0 THEN regr_sxy(ponds_around3000, kitchen_area) / sqrt(regr_sxx(ponds_around3000, kitchen_area) * regr_syy(ponds_around3000, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, kitchen_area) AS pairs, CASE WHEN regr_count(ponds_nearest, kitchen_area) >= 2 AND regr_sxx(ponds_nearest, kitchen_area) > 0 AND regr_syy(ponds_nearest, kitchen_area) > 0 THEN regr_sxy(ponds_nearest, kitchen_area) / sqrt(regr_sxx(ponds_nearest, kitchen_area) * regr_syy(ponds_nearest, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'rooms' AS y, regr_count(rooms, kitchen_area) AS pairs, CASE WHEN regr_count(rooms, kitchen_area) >= 2 AND regr_sxx(rooms, kitchen_area) > 0 AND regr_syy(rooms, kitchen_area) > 0 THEN regr_sxy(rooms, kitchen_area) / sqrt(regr_sxx(rooms, kitchen_area) * regr_syy(rooms, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'total_area' AS y, regr_count(total_area, kitchen_area) AS pairs, CASE WHEN regr_count(total_area, kitchen_area) >= 2 AND regr_sxx(total_area, kitchen_area) > 0 AND regr_syy(total_area, kitchen_area) > 0 THEN regr_sxy(total_area, kitchen_area) / sqrt(regr_sxx(total_area, kitchen_area) * regr_syy(total_area, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'kitchen_area' AS x, 'total_images' AS y, regr_count(total_images, kitchen_area) AS pairs, CASE WHEN regr_count(total_images, kitchen_area) >= 2 AND regr_sxx(total_images, kitchen_area) > 0 AND regr_syy(total_images, kitchen_area) > 0 THEN regr_sxy(total_images, kitchen_area) / sqrt(regr_sxx(total_images, kitchen_area) * regr_syy(total_images, kitchen_area)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'living_area' AS y, regr_count(living_area, last_price) AS pairs, CASE WHEN regr_count(living_area, last_price) >= 2 AND regr_sxx(living_area, last_price) > 0 AND regr_syy(living_area, last_price) > 0 THEN regr_sxy(living_area, last_price) / sqrt(regr_sxx(living_area, last_price) * regr_syy(living_area, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, last_price) AS pairs, CASE WHEN regr_count(parks_around3000, last_price) >= 2 AND regr_sxx(parks_around3000, last_price) > 0 AND regr_syy(parks_around3000, last_price) > 0 THEN regr_sxy(parks_around3000, last_price) / sqrt(regr_sxx(parks_around3000, last_price) * regr_syy(parks_around3000, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, last_price) AS pairs, CASE WHEN regr_count(parks_nearest, last_price) >= 2 AND regr_sxx(parks_nearest, last_price) > 0 AND regr_syy(parks_nearest, last_price) > 0 THEN regr_sxy(parks_nearest, last_price) / sqrt(regr_sxx(parks_nearest, last_price) * regr_syy(parks_nearest, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, last_price) AS pairs, CASE WHEN regr_count(ponds_around3000, last_price) >= 2 AND regr_sxx(ponds_around3000, last_price) > 0 AND regr_syy(ponds_around3000, last_price) > 0 THEN regr_sxy(ponds_around3000, last_price) / sqrt(regr_sxx(ponds_around3000, last_price) * regr_syy(ponds_around3000, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, last_price) AS pairs, CASE WHEN regr_count(ponds_nearest, last_price) >= 2 AND regr_sxx(ponds_nearest, last_price) > 0 AND regr_syy(ponds_nearest, last_price) > 0 THEN regr_sxy(ponds_nearest, last_price) / sqrt(regr_sxx(ponds_nearest, last_price) * regr_syy(ponds_nearest, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'rooms' AS y, regr_count(rooms, last_price) AS pairs, CASE WHEN regr_count(rooms, last_price) >= 2 AND regr_sxx(rooms, last_price) > 0 AND regr_syy(rooms, last_price) > 0 THEN regr_sxy(rooms, last_price) / sqrt(regr_sxx(rooms, last_price) * regr_syy(rooms, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'total_area' AS y, regr_count(total_area, last_price) AS pairs, CASE WHEN regr_count(total_area, last_price) >= 2 AND regr_sxx(total_area, last_price) > 0 AND regr_syy(total_area, last_price) > 0 THEN regr_sxy(total_area, last_price) / sqrt(regr_sxx(total_area, last_price) * regr_syy(total_area, last_price)) END AS r FROM listings
UNION ALL SELECT 'last_price' AS x, 'total_images' AS y, regr_count(total_images, last_price) AS pairs, CASE WHEN regr_count(total_images, last_price) >= 2 AND regr_sxx(total_images, last_price) > 0 AND regr_syy(total_images, last_price) > 0 THEN regr_sxy(total_images, last_price) / sqrt(regr_sxx(total_images, last_price) * regr_syy(total_images, last_price)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'parks_around3000' AS y, regr_count(parks_around3000, living_area) AS pairs, CASE WHEN regr_count(parks_around3000, living_area) >= 2 AND regr_sxx(parks_around3000, living_area) > 0 AND regr_syy(parks_around3000, living_area) > 0 THEN regr_sxy(parks_around3000, living_area) / sqrt(regr_sxx(parks_around3000, living_area) * regr_syy(parks_around3000, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, living_area) AS pairs, CASE WHEN regr_count(parks_nearest, living_area) >= 2 AND regr_sxx(parks_nearest, living_area) > 0 AND regr_syy(parks_nearest, living_area) > 0 THEN regr_sxy(parks_nearest, living_area) / sqrt(regr_sxx(parks_nearest, living_area) * regr_syy(parks_nearest, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, living_area) AS pairs, CASE WHEN regr_count(ponds_around3000, living_area) >= 2 AND regr_sxx(ponds_around3000, living_area) > 0 AND regr_syy(ponds_around3000, living_area) > 0 THEN regr_sxy(ponds_around3000, living_area) / sqrt(regr_sxx(ponds_around3000, living_area) * regr_syy(ponds_around3000, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, living_area) AS pairs, CASE WHEN regr_count(ponds_nearest, living_area) >= 2 AND regr_sxx(ponds_nearest, living_area) > 0 AND regr_syy(ponds_nearest, living_area) > 0 THEN regr_sxy(ponds_nearest, living_area) / sqrt(regr_sxx(ponds_nearest, living_area) * regr_syy(ponds_nearest, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'rooms' AS y, regr_count(rooms, living_area) AS pairs, CASE WHEN regr_count(rooms, living_area) >= 2 AND regr_sxx(rooms, living_area) > 0 AND regr_syy(rooms, living_area) > 0 THEN regr_sxy(rooms, living_area) / sqrt(regr_sxx(rooms, living_area) * regr_syy(rooms, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'total_area' AS y, regr_count(total_area, living_area) AS pairs, CASE WHEN regr_count(total_area, living_area) >= 2 AND regr_sxx(total_area, living_area) > 0 AND regr_syy(total_area, living_area) > 0 THEN regr_sxy(total_area, living_area) / sqrt(regr_sxx(total_area, living_area) * regr_syy(total_area, living_area)) END AS r FROM listings
UNION ALL SELECT 'living_area' AS x, 'total_images' AS y, regr_count(total_images, living_area) AS pairs, CASE WHEN regr_count(total_images, living_area) >= 2 AND regr_sxx(total_images, living_area) > 0 AND regr_syy(total_images, living_area) > 0 THEN regr_sxy(total_images, living_area) / sqrt(regr_sxx(total_images, living_area) * regr_syy(total_images, living_area)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'parks_nearest' AS y, regr_count(parks_nearest, parks_around3000) AS pairs, CASE WHEN regr_count(parks_nearest, parks_around3000) >= 2 AND regr_sxx(parks_nearest, parks_around3000) > 0 AND regr_syy(parks_nearest, parks_around3000) > 0 THEN regr_sxy(parks_nearest, parks_around3000) / sqrt(regr_sxx(parks_nearest, parks_around3000) * regr_syy(parks_nearest, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, parks_around3000) AS pairs, CASE WHEN regr_count(ponds_around3000, parks_around3000) >= 2 AND regr_sxx(ponds_around3000, parks_around3000) > 0 AND regr_syy(ponds_around3000, parks_around3000) > 0 THEN regr_sxy(ponds_around3000, parks_around3000) / sqrt(regr_sxx(ponds_around3000, parks_around3000) * regr_syy(ponds_around3000, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, parks_around3000) AS pairs, CASE WHEN regr_count(ponds_nearest, parks_around3000) >= 2 AND regr_sxx(ponds_nearest, parks_around3000) > 0 AND regr_syy(ponds_nearest, parks_around3000) > 0 THEN regr_sxy(ponds_nearest, parks_around3000) / sqrt(regr_sxx(ponds_nearest, parks_around3000) * regr_syy(ponds_nearest, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'rooms' AS y, regr_count(rooms, parks_around3000) AS pairs, CASE WHEN regr_count(rooms, parks_around3000) >= 2 AND regr_sxx(rooms, parks_around3000) > 0 AND regr_syy(rooms, parks_around3000) > 0 THEN regr_sxy(rooms, parks_around3000) / sqrt(regr_sxx(rooms, parks_around3000) * regr_syy(rooms, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'total_area' AS y, regr_count(total_area, parks_around3000) AS pairs, CASE WHEN regr_count(total_area, parks_around3000) >= 2 AND regr_sxx(total_area, parks_around3000) > 0 AND regr_syy(total_area, parks_around3000) > 0 THEN regr_sxy(total_area, parks_around3000) / sqrt(regr_sxx(total_area, parks_around3000) * regr_syy(total_area, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_around3000' AS x, 'total_images' AS y, regr_count(total_images, parks_around3000) AS pairs, CASE WHEN regr_count(total_images, parks_around3000) >= 2 AND regr_sxx(total_images, parks_around3000) > 0 AND regr_syy(total_images, parks_around3000) > 0 THEN regr_sxy(total_images, parks_around3000) / sqrt(regr_sxx(total_images, parks_around3000) * regr_syy(total_images, parks_around3000)) END AS r FROM listings
UNION ALL SELECT 'parks_nearest' AS x, 'ponds_around3000' AS y, regr_count(ponds_around3000, parks_nearest) AS pairs, CASE WHEN regr_count(ponds_around3000, parks_nearest) >= 2 AND regr_sxx(ponds_around3000, parks_nearest) > 0 AND regr_syy(ponds_around3000, parks_nearest) > 0 THEN regr_sxy(ponds_around3000, parks_nearest) / sqrt(regr_sxx(ponds_around3000, parks_nearest) * regr_syy(ponds_around3000, parks_nearest)) END AS r FROM listings
UNION ALL SELECT 'parks_nearest' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, parks_nearest) AS pairs, CASE WHEN regr_count(ponds_nearest, parks_nearest) >= 2 AND regr_sxx(ponds_nearest, parks_nearest) > 0 AND regr_syy(ponds_nearest, parks_nearest) > 0 THEN regr_sxy(ponds_nearest, parks_nearest) / sqrt(regr_sxx(ponds_nearest, parks_nearest) * regr_syy(ponds_nearest, parks_nearest)) END AS r FROM listings
UNION ALL SELECT 'parks_nearest' AS x, 'rooms' AS y, regr_count(rooms, parks_nearest) AS pairs, CASE WHEN regr_count(rooms, parks_nearest) >= 2 AND regr_sxx(rooms, parks_nearest) > 0 AND regr_syy(rooms, parks_nearest) > 0 THEN regr_sxy(rooms, parks_nearest) / sqrt(regr_sxx(rooms, parks_nearest) * regr_syy(rooms, parks_nearest)) END AS r FROM listings
UNION ALL SELECT 'parks_nearest' AS x, 'total_area' AS y, regr_count(total_area, parks_nearest) AS pairs, CASE WHEN regr_count(total_area, parks_nearest) >= 2 AND regr_sxx(total_area, parks_nearest) > 0 AND regr_syy(total_area, parks_nearest) > 0 THEN regr_sxy(total_area, parks_nearest) / sqrt(regr_sxx(total_area, parks_nearest) * regr_syy(total_area, parks_nearest)) END AS r FROM listings
UNION ALL SELECT 'parks_nearest' AS x, 'total_images' AS y, regr_count(total_images, parks_nearest) AS pairs, CASE WHEN regr_count(total_images, parks_nearest) >= 2 AND regr_sxx(total_images, parks_nearest) > 0 AND regr_syy(total_images, parks_nearest) > 0 THEN regr_sxy(total_images, parks_nearest) / sqrt(regr_sxx(total_images, parks_nearest) * regr_syy(total_images, parks_nearest)) END AS r FROM listings
UNION ALL SELECT 'ponds_around3000' AS x, 'ponds_nearest' AS y, regr_count(ponds_nearest, ponds_around3000) AS pairs, CASE WHEN regr_count(ponds_nearest, ponds_around3000) >= 2 AND regr_sxx(ponds_nearest, ponds_around3000) > 0 AND regr_syy(ponds_nearest, ponds_around3000) > 0 THEN regr_sxy(ponds_nearest, ponds_around3000) / sqrt(regr_sxx(ponds_nearest, ponds_around3000) * regr_syy(ponds_nearest, ponds_around3000)) END AS r FROM listings
UNION ALL SELECT 'ponds_around3000' AS x, 'rooms' AS y, regr_count(rooms, ponds_around3000) AS pairs, CASE WHEN regr_count(rooms, ponds_around3000) >= 2 AND regr_sxx(rooms, ponds_around3000) > 0 AND regr_syy(rooms, ponds_around3000) > 0 THEN regr_sxy(rooms, ponds_around3000) / sqrt(regr_sxx(rooms, ponds_around3000) * regr_syy(rooms, ponds_around3000)) END AS r FROM listings
UNION ALL SELECT 'ponds_around3000' AS x, 'total_area' AS y, regr_count(total_area, ponds_around3000) AS pairs, CASE WHEN regr_count(total_area, ponds_around3000) >= 2 AND regr_sxx(total_area, ponds_around3000) > 0 AND regr_syy(total_area, ponds_around3000) > 0 THEN regr_sxy(total_area, ponds_around3000) / sqrt(regr_sxx(total_area, ponds_around3000) * regr_syy(total_area, ponds_around3000)) END AS r FROM listings
UNION ALL SELECT 'ponds_around3000' AS x, 'total_images' AS y, regr_count(total_images, ponds_around3000) AS pairs, CASE WHEN regr_count(total_images, ponds_around3000) >= 2 AND regr_sxx(total_images, ponds_around3000) > 0 AND regr_syy(total_images, ponds_around3000) > 0 THEN regr_sxy(total_images, ponds_around3000) / sqrt(regr_sxx(total_images, ponds_around3000) * regr_syy(total_images, ponds_around3000)) END AS r FROM listings
UNION ALL SELECT 'ponds_nearest' AS x, 'rooms' AS y, regr_count(rooms, ponds_nearest) AS pairs, CASE WHEN regr_count(rooms, ponds_nearest) >= 2 AND regr_sxx(rooms, ponds_nearest) > 0 AND regr_syy(rooms, ponds_nearest) > 0 THEN regr_sxy(rooms, ponds_nearest) / sqrt(regr_sxx(rooms, ponds_nearest) * regr_syy(rooms, ponds_nearest)) END AS r FROM listings
UNION ALL SELECT 'ponds_nearest' AS x, 'total_area' AS y, regr_count(total_area, ponds_nearest) AS pairs, CASE WHEN regr_count(total_area, ponds_nearest) >= 2 AND regr_sxx(total_area, ponds_nearest) > 0 AND regr_syy(total_area, ponds_nearest) > 0 THEN regr_sxy(total_area, ponds_nearest) / sqrt(regr_sxx(total_area, ponds_nearest) * regr_syy(total_area, ponds_nearest)) END AS r FROM listings
UNION ALL SELECT 'ponds_nearest' AS x, 'total_images' AS y, regr_count(total_images, ponds_nearest) AS pairs, CASE WHEN regr_count(total_images, ponds_nearest) >= 2 AND regr_sxx(total_images, ponds_nearest) > 0 AND regr_syy(total_images, ponds_nearest) > 0 THEN regr_sxy(total_images, ponds_nearest) / sqrt(regr_sxx(total_images, ponds_nearest) * regr_syy(total_images, ponds_nearest)) END AS r FROM listings
UNION ALL SELECT 'rooms' AS x, 'total_area' AS y, regr_count(total_area, rooms) AS pairs, CASE WHEN regr_count(total_area, rooms) >= 2 AND regr_sxx(total_area, rooms) > 0 AND regr_syy(total_area, rooms) > 0 THEN regr_sxy(total_area, rooms) / sqrt(regr_sxx(total_area, rooms) * regr_syy(total_area, rooms)) END AS r FROM listings
UNION ALL SELECT 'rooms' AS x, 'total_images' AS y, regr_count(total_images, rooms) AS pairs, CASE WHEN regr_count(total_images, rooms) >= 2 AND regr_sxx(total_images, rooms) > 0 AND regr_syy(total_images, rooms) > 0 THEN regr_sxy(total_images, rooms) / sqrt(regr_sxx(total_images, rooms) * regr_syy(total_images, rooms)) END AS r FROM listings
UNION ALL SELECT 'total_area' AS x, 'total_images' AS y, regr_count(total_images, total_area) AS pairs, CASE WHEN regr_count(total_images, total_area) >= 2 AND regr_sxx(total_images, total_area) > 0 AND regr_syy(total_images, total_area) > 0 THEN regr_sxy(total_images, total_area) / sqrt(regr_sxx(total_images, total_area) * regr_syy(total_images, total_area)) END AS r FROM listings
