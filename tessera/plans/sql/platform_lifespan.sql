-- First and last release year per platform, the span, and the mean span.
WITH p AS (SELECT platform, min(year_of_release) AS first_year, max(year_of_release) AS last_year
           FROM @clean_games@ AS g GROUP BY platform)
SELECT platform, first_year, last_year, last_year - first_year + 1 AS span_years,
       avg(last_year - first_year + 1) OVER () AS mean_span
FROM p
