-- Revenue per user by days since the first visit, against the cost of a user of the channel.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM app_log),
lim AS (SELECT CAST(max(event_ts) AS DATE) - 13 AS d FROM r WHERE record_type = 'session'),
f AS (
    SELECT user_id, channel, event_ts AS first_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, record_id) AS n
        FROM r WHERE record_type = 'session' AND user_id IS NOT NULL)
    WHERE n = 1 AND CAST(event_ts AS DATE) <= (SELECT d FROM lim)
),
u AS (SELECT channel, count(*) AS users FROM f GROUP BY channel),
o AS (
    SELECT f.channel, CAST(r.event_ts AS DATE) - CAST(first_ts AS DATE) AS day, amount
    FROM f JOIN r ON r.user_id = f.user_id AND r.record_type = 'order' AND r.event_ts >= first_ts
),
b AS (
    SELECT u.channel, CAST(age AS INTEGER) AS age, users,
           coalesce((SELECT sum(amount) FROM o WHERE o.channel IS NOT DISTINCT FROM u.channel AND day <= age), 0) AS revenue,
           coalesce((SELECT sum(amount) FROM r WHERE record_type = 'cost' AND r.channel IS NOT DISTINCT FROM u.channel
                     AND CAST(event_ts AS DATE) <= (SELECT d FROM lim)), 0) / users AS cac
    FROM u CROSS JOIN range(14) t(age)
)
SELECT channel, age, users, revenue, revenue / users AS ltv, cac, revenue / users / nullif(cac, 0) AS roi FROM b
