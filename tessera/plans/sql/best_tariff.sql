-- The plan under which all of a subscriber's months together would have cost least.
WITH c AS (SELECT id, min(user_id) AS user_id, date_trunc('month', min(call_date)) AS month, CAST(ceil(min(duration)) AS BIGINT) AS minutes FROM calls GROUP BY id),
m AS (SELECT id, min(user_id) AS user_id, date_trunc('month', min(message_date)) AS month FROM messages GROUP BY id),
s AS (SELECT id, min(user_id) AS user_id, date_trunc('month', min(session_date)) AS month, min(CAST(mb_used AS DECIMAL(18, 2))) AS mb FROM internet GROUP BY id),
u AS (
    SELECT user_id, month, sum(minutes) AS minutes, sum(n) AS messages, sum(mb) AS mb FROM (
        SELECT user_id, month, minutes, 0 AS n, 0 AS mb FROM c UNION ALL SELECT user_id, month, 0, 1, 0 FROM m UNION ALL SELECT user_id, month, 0, 0, mb FROM s)
    GROUP BY ALL
),
cost AS (
    SELECT user_id, tariff, tariff_name, count(*) AS months, CAST(sum(rub_monthly_fee + greatest(minutes - minutes_included, 0) * rub_per_minute
           + greatest(messages - messages_included, 0) * rub_per_message + ceil(greatest(mb - mb_per_month_included, 0) / 1024.0) * rub_per_gb) AS BIGINT) AS cost
    FROM u JOIN users USING (user_id) CROSS JOIN tariffs GROUP BY ALL
)
SELECT user_id, max(months) AS months, tariff, max(cost) FILTER (tariff_name = tariff) AS current_cost,
       arg_min(tariff_name, (cost, tariff_name <> tariff, tariff_name)) AS best_tariff, min(cost) AS best_cost, current_cost - best_cost AS saving
FROM cost GROUP BY user_id, tariff
