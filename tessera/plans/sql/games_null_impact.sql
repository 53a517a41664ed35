-- Regional sales held by raw rows without a release year.
WITH u AS (
  SELECT 'NA_sales' AS measure, coalesce(sum(NA_sales) FILTER (WHERE Year_of_Release IS NULL), 0) AS missing_sum, coalesce(sum(NA_sales), 0) AS total FROM games
  UNION ALL SELECT 'EU_sales', coalesce(sum(EU_sales) FILTER (WHERE Year_of_Release IS NULL), 0), coalesce(sum(EU_sales), 0) FROM games
  UNION ALL SELECT 'JP_sales', coalesce(sum(JP_sales) FILTER (WHERE Year_of_Release IS NULL), 0), coalesce(sum(JP_sales), 0) FROM games
  UNION ALL SELECT 'Other_sales', coalesce(sum(Other_sales) FILTER (WHERE Year_of_Release IS NULL), 0), coalesce(sum(Other_sales), 0) FROM games)
SELECT measure, CAST(missing_sum AS DOUBLE) AS missing_sum, CAST(total AS DOUBLE) AS total,
       CAST(missing_sum AS DOUBLE) / nullif(total, 0) AS share FROM u
