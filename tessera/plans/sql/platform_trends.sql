-- Yearly sales of the five best-selling platforms, over all years and over 2014-2016.
WITH g AS (SELECT * FROM @clean_games@ AS cg),
s AS (SELECT 'all' AS scope, * FROM g UNION ALL SELECT '2014-2016', * FROM g WHERE year_of_release BETWEEN 2014 AND 2016),
r AS (SELECT scope, platform, CAST(row_number() OVER (PARTITION BY scope ORDER BY sum(total_sales) DESC, platform) AS INTEGER) AS platform_rank
      FROM s GROUP BY scope, platform)
SELECT s.scope, s.platform, r.platform_rank, s.year_of_release, sum(s.total_sales) AS total_sales
FROM s JOIN r ON r.scope = s.scope AND r.platform = s.platform
WHERE r.platform_rank <= 5
GROUP BY s.scope, s.platform, r.platform_rank, s.year_of_release
