-- Every row of a release listed more than once.
WITH r AS (
    SELECT lower(Name) AS name, lower(Platform) AS platform, CAST(Year_of_Release AS BIGINT) AS year_of_release, Genre AS genre,
           NA_sales + EU_sales + JP_sales + Other_sales AS total_sales
    FROM games WHERE Year_of_Release IS NOT NULL AND Genre IS NOT NULL
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY name, platform, year_of_release) AS copies FROM r) WHERE copies > 1
