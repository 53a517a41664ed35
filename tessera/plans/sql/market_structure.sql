-- Venues, shares, chains and median bills by district and category.
WITH v AS (
    SELECT area, lower(trim(category)) AS category, is_chain, coalesce((bill_from + bill_to) / 2, bill_from, bill_to) AS bill
    FROM (SELECT DISTINCT ON (place_id) * FROM places WHERE kind = 'venue')
)
SELECT area, category, count(*) AS venues, count(*) / sum(count(*)) OVER (PARTITION BY area) AS area_share,
       count(*) FILTER (is_chain) AS chains, quantile_cont(bill, 0.5) AS median_bill
FROM v GROUP BY area, category
