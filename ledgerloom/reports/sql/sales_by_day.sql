-- Count, revenue and mean of every order day. The mean is rounded in whole cents, as "/" gives a double.
SELECT order_date::DATE AS summary_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(16, 2) AS total_revenue,
    (sign(total_revenue) * ((abs(total_revenue)::DECIMAL(38, 2) * 200)::HUGEINT + total_orders) // (2 * total_orders)
        * 0.01)::DECIMAL(16, 2) AS avg_order_value
FROM sales_orders WHERE status <> 'cancelled' GROUP BY summary_date
