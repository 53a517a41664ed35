-- Monthly revenue per subscriber: fee plus priced overage; data overage in whole gigabytes per month.
WITH c AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(call_date)) AS DATE) AS month,
                  min(duration) AS duration FROM calls GROUP BY id),
     m AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(message_date)) AS DATE) AS month
           FROM messages GROUP BY id),
     s AS (SELECT id, min(user_id) AS user_id, CAST(date_trunc('month', min(session_date)) AS DATE) AS month,
                  min(CAST(mb_used AS DECIMAL(18, 2))) AS mb FROM internet GROUP BY id),
     keys AS (SELECT user_id, month FROM c UNION SELECT user_id, month FROM m UNION SELECT user_id, month FROM s),
     ca AS (SELECT user_id, month, count(*) AS calls, sum(CAST(ceil(duration) AS BIGINT)) AS minutes FROM c GROUP BY 1, 2),
     ma AS (SELECT user_id, month, count(*) AS messages FROM m GROUP BY 1, 2),
     sa AS (SELECT user_id, month, sum(mb) AS mb FROM s GROUP BY 1, 2),
     usage AS (
       SELECT k.user_id, k.month, coalesce(ca.calls, 0) AS calls, coalesce(ca.minutes, 0) AS minutes,
              coalesce(ma.messages, 0) AS messages, coalesce(sa.mb, 0) AS mb
       FROM keys k
       LEFT JOIN ca ON ca.user_id = k.user_id AND ca.month = k.month
       LEFT JOIN ma ON ma.user_id = k.user_id AND ma.month = k.month
       LEFT JOIN sa ON sa.user_id = k.user_id AND sa.month = k.month),
     priced AS (
       SELECT u.*, us.tariff, us.city, t.*,
              CAST(ceil(greatest(u.mb - t.mb_per_month_included, 0) / 1024.0) AS BIGINT) AS extra_gb
       FROM usage u JOIN users us ON us.user_id = u.user_id JOIN tariffs t ON t.tariff_name = us.tariff)
SELECT user_id, month, tariff, city, CAST(calls AS BIGINT) AS calls, CAST(minutes AS BIGINT) AS minutes,
       CAST(messages AS BIGINT) AS messages, CAST(mb AS DOUBLE) AS mb_used, extra_gb,
       CAST(rub_monthly_fee + greatest(minutes - minutes_included, 0) * rub_per_minute
            + greatest(messages - messages_included, 0) * rub_per_message + extra_gb * rub_per_gb AS BIGINT) AS revenue
FROM priced
