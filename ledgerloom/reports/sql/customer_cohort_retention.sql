WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_orders WHERE status <> 'cancelled'
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(total_amount)::DECIMAL(24, 2) AS revenue
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
