-- uses: sales_by_day, merge_order_changes
WITH truth AS (
    SELECT order_date::DATE AS summary_date, count(*) AS orders, sum(total_amount)::DECIMAL(16, 2) AS revenue
    FROM merge_order_changes WHERE status <> 'cancelled' GROUP BY ALL
), refreshed AS (
    SELECT * FROM truth WHERE summary_date >= DATE '2025-06-23'
), summary AS (
    SELECT summary_date, total_orders, total_revenue FROM sales_by_day ANTI JOIN refreshed USING (summary_date)
    UNION ALL
    SELECT * FROM refreshed
)
SELECT summary_date, total_orders, total_revenue, coalesce(orders, 0) AS true_orders,
    coalesce(revenue, 0) AS true_revenue,
    total_orders IS NULL OR total_orders <> true_orders OR total_revenue <> true_revenue AS stale
FROM summary FULL JOIN truth USING (summary_date)
