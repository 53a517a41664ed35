-- Market value of every listing by comparable ones, and prices far outside the usual.
WITH l AS (
    SELECT regexp_replace(replace(replace(locality_name, 'ё', 'е'), 'Ё', 'Е'), '^[^А-Я]+([А-Я])', '\1') AS locality_name,
           CAST(round_even(cityCenters_nearest / 1000, 0) AS BIGINT) AS center_km, rooms, total_area, last_price,
           CASE WHEN total_area > 0 THEN last_price / total_area END AS price_per_m2
    FROM listings
),
g AS (
    SELECT locality_name, center_km, rooms, count(price_per_m2) AS n, quantile_cont(price_per_m2, 0.25) AS low,
           quantile_cont(price_per_m2, 0.5) AS middle, quantile_cont(price_per_m2, 0.75) AS high FROM l GROUP BY ALL
)
SELECT l.locality_name, l.center_km, l.rooms, total_area, last_price, price_per_m2, CASE WHEN price_per_m2 IS NOT NULL THEN n END AS comparables,
       CASE WHEN price_per_m2 IS NOT NULL THEN total_area * middle END AS market_value,
       price_per_m2 < low - 1.5 * (high - low) OR price_per_m2 > high + 1.5 * (high - low) AS suspicious
FROM l JOIN g ON l.locality_name IS NOT DISTINCT FROM g.locality_name AND l.center_km IS NOT DISTINCT FROM g.center_km AND l.rooms IS NOT DISTINCT FROM g.rooms
