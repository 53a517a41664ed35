-- Percent missing per raw games column, for columns with gaps.
WITH u AS (
  SELECT 'Name' AS "column", count(*) FILTER (WHERE Name IS NULL) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Platform' AS "column", count(*) FILTER (WHERE Platform IS NULL) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Year_of_Release' AS "column", count(*) FILTER (WHERE Year_of_Release IS NULL OR isnan(Year_of_Release)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Genre' AS "column", count(*) FILTER (WHERE Genre IS NULL) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'NA_sales' AS "column", count(*) FILTER (WHERE NA_sales IS NULL OR isnan(NA_sales)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'EU_sales' AS "column", count(*) FILTER (WHERE EU_sales IS NULL OR isnan(EU_sales)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'JP_sales' AS "column", count(*) FILTER (WHERE JP_sales IS NULL OR isnan(JP_sales)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Other_sales' AS "column", count(*) FILTER (WHERE Other_sales IS NULL OR isnan(Other_sales)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Critic_Score' AS "column", count(*) FILTER (WHERE Critic_Score IS NULL OR isnan(Critic_Score)) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'User_Score' AS "column", count(*) FILTER (WHERE User_Score IS NULL) AS nulls, count(*) AS n FROM games
  UNION ALL SELECT 'Rating' AS "column", count(*) FILTER (WHERE Rating IS NULL) AS nulls, count(*) AS n FROM games)
SELECT "column", nulls, 100.0 * nulls / n AS null_pct FROM u WHERE nulls > 0
