-- Rule violation counts per usage table.
WITH r AS (
  SELECT 'calls' AS tbl, id, user_id, call_date AS d, duration AS amount FROM calls
  UNION ALL SELECT 'messages', id, user_id, message_date, NULL FROM messages
  UNION ALL SELECT 'internet', id, user_id, session_date, mb_used FROM internet)
SELECT r.tbl AS "table", count(*) AS rows, count(*) - count(DISTINCT r.id) AS repeated,
       count(*) FILTER (WHERE u.user_id IS NULL) AS unknown_user,
       count(*) FILTER (WHERE u.user_id IS NOT NULL AND r.d < u.reg_date) AS before_reg,
       count(*) FILTER (WHERE u.user_id IS NOT NULL AND u.churn_date IS NOT NULL AND r.d > u.churn_date) AS after_churn,
       count(*) FILTER (WHERE r.amount < 0) AS negative
FROM r LEFT JOIN users u ON u.user_id = r.user_id
GROUP BY r.tbl
