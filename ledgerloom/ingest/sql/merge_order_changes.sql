-- uses: order_records
-- leaves out: id
WITH winners AS (
    SELECT * FROM order_records WHERE write_mode = 'upsert' AND customer_id IN (SELECT id FROM customers)
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT order_no, customer_id, status, order_date, currency, total_amount,
    CASE WHEN order_no IN (SELECT order_no FROM sales_orders) THEN 'updated' ELSE 'inserted' END AS merge_result,
    record_id
FROM winners
UNION ALL
SELECT order_no, customer_id, status, order_date, currency, total_amount, 'kept', NULL
FROM sales_orders ANTI JOIN winners USING (order_no)
