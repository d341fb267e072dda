-- uses: invoice_balances
WITH collected AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, max(last_paid_at)::DATE - order_date::DATE AS waited
    FROM sales_orders o JOIN invoice_balances i ON i.order_id = o.id
    WHERE o.status <> 'cancelled' AND i.status <> 'cancelled'
    GROUP BY o.id, order_date HAVING bool_and(payment_count > 0 AND paid_total >= amount)
)
SELECT order_month, count(*) AS order_count, avg(waited) AS mean_days,
    list(waited ORDER BY waited)[(count(*) + 1) // 2]::INT AS median_days,
    list(waited ORDER BY waited)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM collected GROUP BY order_month
