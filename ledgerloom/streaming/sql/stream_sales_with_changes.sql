-- uses: order_records
WITH winners AS (
    SELECT * FROM order_records WHERE write_mode = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT order_date::DATE AS summary_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(16, 2) AS total_revenue
FROM (SELECT * FROM winners UNION ALL BY NAME SELECT * FROM sales_orders ANTI JOIN winners USING (order_no))
WHERE status <> 'cancelled' GROUP BY ALL
