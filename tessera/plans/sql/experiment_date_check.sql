-- Order and visitor-count date ranges per test and whether they agree.
WITH o AS (SELECT test_id, min(date) AS orders_first, max(date) AS orders_last FROM ab_orders GROUP BY test_id),
v AS (SELECT test_id, min(date) AS visitors_first, max(date) AS visitors_last FROM ab_visitors GROUP BY test_id)
SELECT coalesce(o.test_id, v.test_id) AS test_id, orders_first, orders_last, visitors_first, visitors_last,
       coalesce(orders_first = visitors_first AND orders_last = visitors_last, false) AS agree
FROM o FULL JOIN v ON o.test_id = v.test_id
