-- One cleaned row per title, platform and year, the first in file order.
WITH raw AS (SELECT *, row_number() OVER () AS rn FROM games),
f AS (SELECT lower(Name) AS name, lower(Platform) AS platform, CAST(Year_of_Release AS BIGINT) AS year_of_release,
             Genre AS genre, NA_sales AS na_sales, EU_sales AS eu_sales, JP_sales AS jp_sales, Other_sales AS other_sales,
             Critic_Score AS critic_score, CAST(CASE WHEN User_Score = 'tbd' THEN NULL ELSE User_Score END AS DOUBLE) AS user_score,
             CASE WHEN Rating IS NULL OR Rating = 'RP' THEN 'unknown' ELSE Rating END AS rating,
             NA_sales + EU_sales + JP_sales + Other_sales AS total_sales, rn
      FROM raw WHERE Year_of_Release IS NOT NULL AND Genre IS NOT NULL)
SELECT name, platform, year_of_release, genre, na_sales, eu_sales, jp_sales, other_sales, critic_score, user_score,
       rating, total_sales
FROM (SELECT *, row_number() OVER (PARTITION BY name, platform, year_of_release ORDER BY rn) AS k FROM f) t
WHERE k = 1
