-- User-months over each allowance, revenue, fees and overage revenue per plan and month.
SELECT b.tariff, b.month, count(*) AS user_months,
       count(*) FILTER (WHERE b.minutes > t.minutes_included) AS over_minutes,
       count(*) FILTER (WHERE b.messages > t.messages_included) AS over_messages,
       count(*) FILTER (WHERE b.mb_used > t.mb_per_month_included) AS over_data,
       CAST(sum(b.revenue) AS BIGINT) AS revenue_total, CAST(sum(t.rub_monthly_fee) AS BIGINT) AS fee_total,
       CAST(sum(b.revenue) - sum(t.rub_monthly_fee) AS BIGINT) AS overage_revenue
FROM @monthly_bill@ AS b JOIN tariffs t ON t.tariff_name = b.tariff
GROUP BY b.tariff, b.month
