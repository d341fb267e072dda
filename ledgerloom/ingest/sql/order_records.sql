-- The valid sales order records, typed.
-- uses: valid_records
SELECT record_id, received_at, write_mode, sent_id, value['order_no'] AS order_no,
    value['customer_id']::BIGINT AS customer_id, value['status'] AS status,
    value['order_date']::TIMESTAMPTZ AS order_date, value['currency'] AS currency,
    value['total_amount']::DECIMAL(14, 2) AS total_amount
FROM valid_records WHERE table_name = 'sales_orders'
