-- Cost of a new user by channel of the first visit and month.
WITH f AS (
    SELECT channel, CAST(date_trunc('month', event_ts) AS DATE) AS month, count(*) AS new_users FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, record_id) AS n
        FROM app_log WHERE record_type = 'session' AND user_id IS NOT NULL) WHERE n = 1 GROUP BY ALL
),
c AS (
    SELECT channel, CAST(date_trunc('month', event_ts) AS DATE) AS month, sum(amount) AS spent
    FROM (SELECT DISTINCT ON (record_id) * FROM app_log WHERE record_type = 'cost') GROUP BY ALL
)
SELECT coalesce(f.channel, c.channel) AS channel, coalesce(f.month, c.month) AS month, coalesce(spent, 0) AS spent,
       coalesce(new_users, 0) AS new_users, spent / nullif(new_users, 0) AS cost_per_user
FROM f FULL JOIN c ON f.channel IS NOT DISTINCT FROM c.channel AND f.month = c.month
