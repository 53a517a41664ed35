-- Users reaching view, click, signup, purchase in order, each step at or after the previous one.
WITH e AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS t FROM e WHERE event_type = 'view' GROUP BY user_id),
s2 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s1 ON s1.user_id = e.user_id AND e.ts >= s1.t
       WHERE e.event_type = 'click' GROUP BY e.user_id),
s3 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s2 ON s2.user_id = e.user_id AND e.ts >= s2.t
       WHERE e.event_type = 'signup' GROUP BY e.user_id),
s4 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s3 ON s3.user_id = e.user_id AND e.ts >= s3.t
       WHERE e.event_type = 'purchase' GROUP BY e.user_id),
c AS (
    SELECT 1 AS step, 'view' AS event_type, (SELECT count(*) FROM s1) AS users
    UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'signup', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT CAST(step AS INTEGER) AS step, event_type, users,
       CASE WHEN step = 1 THEN 1.0
            ELSE users / nullif(lag(users) OVER (ORDER BY step), 0) END AS rate_prev,
       users / nullif(first_value(users) OVER (ORDER BY step), 0) AS rate_first
FROM c
