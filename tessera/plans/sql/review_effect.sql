-- Pearson r of critic and user scores with total sales, overall and per platform, 2014-2016.
WITH g AS (SELECT * FROM @clean_games@ AS cg WHERE year_of_release BETWEEN 2014 AND 2016),
s AS (SELECT platform, 'critic_score' AS score, critic_score AS v, total_sales FROM g
      UNION ALL SELECT platform, 'user_score', user_score, total_sales FROM g),
u AS (SELECT platform, score, v, total_sales FROM s UNION ALL SELECT 'all', score, v, total_sales FROM s)
SELECT platform, score, regr_count(total_sales, v) AS pairs,
       CASE WHEN regr_count(total_sales, v) >= 2 AND regr_sxx(total_sales, v) > 0 AND regr_syy(total_sales, v) > 0
            THEN regr_sxy(total_sales, v) / sqrt(regr_sxx(total_sales, v) * regr_syy(total_sales, v)) END AS r
FROM u GROUP BY platform, score
