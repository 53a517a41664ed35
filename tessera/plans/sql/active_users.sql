-- Distinct users per day, ISO week (Monday) and month.
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM events WHERE ts IS NOT NULL)
SELECT 'day' AS grain, d AS period_start, count(DISTINCT user_id) AS users FROM d GROUP BY d
UNION ALL
SELECT 'week', CAST(date_trunc('week', d) AS DATE), count(DISTINCT user_id) FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(DISTINCT user_id) FROM d GROUP BY 2
