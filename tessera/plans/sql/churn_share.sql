-- Share of subscribers with a churn date.
SELECT count(*) AS users, count(churn_date) AS churned,
       100.0 * count(churn_date) / nullif(count(*), 0) AS churn_pct
FROM users
