-- Mean, sample standard deviation and exact median of monthly usage and revenue per plan and month.
SELECT tariff, month, count(*) AS user_months,
       avg(minutes) AS minutes_mean, stddev_samp(minutes) AS minutes_std, quantile_cont(minutes, 0.5) AS minutes_median,
       avg(messages) AS messages_mean, stddev_samp(messages) AS messages_std, quantile_cont(messages, 0.5) AS messages_median,
       avg(mb_used) AS mb_used_mean, stddev_samp(mb_used) AS mb_used_std, quantile_cont(mb_used, 0.5) AS mb_used_median,
       avg(revenue) AS revenue_mean, stddev_samp(revenue) AS revenue_std, quantile_cont(revenue, 0.5) AS revenue_median
FROM @monthly_bill@ AS b
GROUP BY tariff, month
