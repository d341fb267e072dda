-- uses: order_records
-- leaves out: id
WITH taken AS (
    SELECT * EXCLUDE (received_at, write_mode) FROM order_records
    WHERE write_mode = 'insert' AND customer_id IN (SELECT id FROM customers)
)
SELECT * FROM taken t
WHERE NOT EXISTS (SELECT 1 FROM sales_orders s WHERE s.order_no = t.order_no)
    AND NOT EXISTS (SELECT 1 FROM sales_orders s WHERE s.id = t.sent_id)
    AND NOT EXISTS (SELECT 1 FROM taken e WHERE e.order_no = t.order_no AND e.record_id < t.record_id)
    AND NOT EXISTS (SELECT 1 FROM taken e WHERE e.sent_id = t.sent_id AND e.record_id < t.record_id)
