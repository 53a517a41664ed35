-- Distinct titles per release year.
SELECT year_of_release, count(DISTINCT name) AS releases FROM @clean_games@ AS g GROUP BY year_of_release
