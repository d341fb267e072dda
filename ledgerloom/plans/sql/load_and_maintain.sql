-- uses: load_erp_tables
WITH loaded AS MATERIALIZED (
    SELECT table_name, sent_id, value FROM valid_records
    WHERE record_id IN (SELECT record_id FROM load_erp_tables WHERE outcome = 'loaded')
), all_rates AS (
    SELECT base_currency, quote_currency, fetched_at FROM exchange_rates
    UNION ALL
    SELECT value['base_currency'], value['quote_currency'], value['fetched_at']::TIMESTAMPTZ
    FROM loaded WHERE table_name = 'exchange_rates'
), all_orders AS (
    SELECT status, order_date FROM sales_orders
    UNION ALL
    SELECT value['status'], value['order_date']::TIMESTAMPTZ FROM loaded WHERE table_name = 'sales_orders'
), all_invoices AS (
    SELECT status, due_date FROM invoices
    UNION ALL
    SELECT value['status'], value['due_date']::DATE FROM loaded WHERE table_name = 'invoices'
), all_products AS (
    SELECT id AS product_id, reorder_level, is_active FROM products
    UNION ALL
    SELECT sent_id, value['reorder_level']::INT, value['is_active']::BOOLEAN FROM loaded WHERE table_name = 'products'
), all_stock AS (
    SELECT product_id, warehouse, quantity FROM inventory
    UNION ALL
    SELECT value['product_id']::BIGINT, value['warehouse'], value['quantity']::INT
    FROM loaded WHERE table_name = 'inventory'
), counted(table_name, kind) AS (
    SELECT table_name, 'declared' FROM column_rules
    UNION ALL SELECT unnest(['daily_sales_summary', 'stock_alerts', 'job_run_details']), 'declared'
    UNION ALL SELECT table_name, 'before' FROM stored_keys
    UNION ALL SELECT 'stock_alerts', 'before' FROM stock_alerts
    UNION ALL SELECT 'cron_job_logs', 'before' FROM cron_job_logs
    UNION ALL SELECT 'job_run_details', 'before' FROM job_run_details
    UNION ALL SELECT table_name, 'loaded' FROM loaded
    UNION ALL SELECT 'exchange_rates', 'inserted' FROM all_rates GROUP BY base_currency, quote_currency
    UNION ALL SELECT 'daily_sales_summary', 'inserted' FROM all_orders
        WHERE status <> 'cancelled' AND order_date::DATE >= DATE '2025-06-23' GROUP BY order_date::DATE
    UNION ALL SELECT 'invoices', 'updated' FROM all_invoices WHERE status = 'pending' AND due_date < DATE '2025-06-30'
    UNION ALL SELECT 'stock_alerts', 'inserted' FROM all_stock JOIN all_products USING (product_id)
        ANTI JOIN (SELECT * FROM stock_alerts WHERE alert_status = 'open') USING (product_id, warehouse)
        WHERE is_active AND quantity <= reorder_level
    UNION ALL SELECT 'cron_job_logs', 'inserted' FROM range(5)
    UNION ALL SELECT 'cron_job_logs', 'deleted' FROM cron_job_logs WHERE run_at < TIMESTAMPTZ '2025-06-23 12:00:00+00'
    UNION ALL SELECT 'exchange_rates', 'deleted' FROM all_rates WHERE fetched_at < TIMESTAMPTZ '2025-05-31 12:00:00+00'
    UNION ALL SELECT 'job_run_details', 'deleted' FROM job_run_details
        WHERE end_time < TIMESTAMPTZ '2025-06-23 12:00:00+00'
)
SELECT table_name, count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'loaded') AS rows_loaded,
    count(*) FILTER (kind = 'inserted') AS rows_inserted, count(*) FILTER (kind = 'updated') AS rows_updated,
    count(*) FILTER (kind = 'deleted') AS rows_deleted,
    rows_before + rows_loaded + rows_inserted - rows_deleted AS rows_after
FROM counted GROUP BY table_name
