-- Calls, rounded-up minutes, messages and megabytes per subscriber and calendar month.
WITH c AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(call_date)) AS DATE) AS month,
                  min(duration) AS duration FROM calls GROUP BY id),
     m AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(message_date)) AS DATE) AS month
           FROM messages GROUP BY id),
     s AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(session_date)) AS DATE) AS month,
                  min(mb_used) AS mb_used FROM internet GROUP BY id),
     keys AS (SELECT user_id, month FROM c UNION SELECT user_id, month FROM m UNION SELECT user_id, month FROM s),
     ca AS (SELECT user_id, month, count(*) AS calls, sum(CAST(ceil(duration) AS BIGINT)) AS minutes FROM c GROUP BY 1, 2),
     ma AS (SELECT user_id, month, count(*) AS messages FROM m GROUP BY 1, 2),
     sa AS (SELECT user_id, month, sum(mb_used) AS mb_used FROM s GROUP BY 1, 2)
SELECT k.user_id, k.month,
       CAST(coalesce(ca.calls, 0) AS BIGINT) AS calls, CAST(coalesce(ca.minutes, 0) AS BIGINT) AS minutes,
       CAST(coalesce(ma.messages, 0) AS BIGINT) AS messages, CAST(coalesce(sa.mb_used, 0) AS DOUBLE) AS mb_used
FROM keys k
LEFT JOIN ca ON ca.user_id = k.user_id AND ca.month = k.month
LEFT JOIN ma ON ma.user_id = k.user_id AND ma.month = k.month
LEFT JOIN sa ON sa.user_id = k.user_id AND sa.month = k.month
