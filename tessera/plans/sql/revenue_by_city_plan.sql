-- Subscribers, user-months and revenue total, mean and median per city and plan.
SELECT city, tariff, count(DISTINCT user_id) AS subscribers, count(*) AS user_months,
       CAST(sum(revenue) AS BIGINT) AS revenue_total, avg(revenue) AS revenue_mean,
       quantile_cont(revenue, 0.5) AS revenue_median
FROM @monthly_bill@ AS b
GROUP BY city, tariff
