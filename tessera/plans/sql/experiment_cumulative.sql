-- Cumulative orders, buyers, revenue and visitors per test, arm and order date (theta joins).
WITH d AS (SELECT DISTINCT test_id, "group", date FROM ab_orders)
SELECT d.test_id, d."group", d.date,
       (SELECT count(*) FROM ab_orders o WHERE o.test_id = d.test_id AND o."group" = d."group" AND o.date <= d.date) AS orders,
       (SELECT count(DISTINCT visitorId) FROM ab_orders o WHERE o.test_id = d.test_id AND o."group" = d."group" AND o.date <= d.date) AS buyers,
       (SELECT sum(revenue) FROM ab_orders o WHERE o.test_id = d.test_id AND o."group" = d."group" AND o.date <= d.date) AS revenue,
       (SELECT CAST(coalesce(sum(visitors), 0) AS BIGINT) FROM ab_visitors v WHERE v.test_id = d.test_id AND v."group" = d."group" AND v.date <= d.date) AS visitors,
       (SELECT sum(revenue) / count(*) FROM ab_orders o WHERE o.test_id = d.test_id AND o."group" = d."group" AND o.date <= d.date) AS avg_check,
       (SELECT count(*) FROM ab_orders o WHERE o.test_id = d.test_id AND o."group" = d."group" AND o.date <= d.date)
         / nullif((SELECT sum(visitors) FROM ab_visitors v WHERE v.test_id = d.test_id AND v."group" = d."group" AND v.date <= d.date), 0) AS conversion
FROM d
