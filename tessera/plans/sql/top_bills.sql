-- The ten highest bills of each month, ties by user id.
SELECT month, position, user_id, tariff, city, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, user_id) AS INTEGER) AS position
  FROM @monthly_bill@ AS b) t
WHERE position <= 10
