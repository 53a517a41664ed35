-- Visitors with too many orders in an arm or an order above the revenue limit, per test.
WITH pv AS (SELECT test_id, visitorId, "group", count(*) AS n FROM ab_orders GROUP BY 1, 2, 3),
ol AS (SELECT test_id, quantile_cont(n, 0.99) AS order_limit FROM pv GROUP BY test_id),
rl AS (SELECT test_id, quantile_cont(revenue, 0.99) AS revenue_limit FROM ab_orders GROUP BY test_id),
f AS (SELECT pv.test_id, pv.visitorId FROM pv JOIN ol USING (test_id) WHERE pv.n > ol.order_limit
      UNION SELECT o.test_id, o.visitorId FROM ab_orders o JOIN rl USING (test_id) WHERE o.revenue > rl.revenue_limit)
SELECT f.test_id, f.visitorId, ol.order_limit, rl.revenue_limit FROM f JOIN ol USING (test_id) JOIN rl USING (test_id)
