-- uses: latest_exchange_rates, sales_by_day, check_low_stock
WITH counts AS (
    SELECT (SELECT count(*) FROM latest_exchange_rates) AS pairs,
        (SELECT count(*) FROM exchange_rates) AS rates,
        (SELECT count(*) FROM exchange_rates WHERE fetched_at < TIMESTAMPTZ '2025-06-03 12:00:00+00') AS old_rates,
        (SELECT count(*) FROM check_low_stock) AS new_alerts,
        (SELECT count(*) FROM stock_alerts) AS alerts,
        (SELECT count(*) FROM invoices WHERE status = 'pending' AND due_date < DATE '2025-07-03') AS late_invoices,
        (SELECT count(*) FROM invoices) AS all_invoices,
        (SELECT count(*) FROM sales_by_day WHERE summary_date >= DATE '2025-06-23') AS summary_days
), runs(job_name, days_in, message, table_rows) AS (
    SELECT 'job_update_exchange_rates', unnest([0, 3]), 'seeded ' || pairs || ' new rate rows',
        rates + unnest([1, 2]) * pairs
    FROM counts
    UNION ALL
    SELECT 'job_daily_sales_summary', unnest([0, 3]), 'summary upserted for last 7 days', summary_days FROM counts
    UNION ALL
    SELECT 'job_mark_overdue_invoices', 3, late_invoices || ' invoice(s) marked overdue', all_invoices FROM counts
    UNION ALL
    SELECT 'job_check_low_stock', 3, new_alerts || ' new alert(s)', alerts + new_alerts FROM counts
    UNION ALL
    SELECT 'job_cleanup', 3, 'old logs and fx history trimmed', rates + 2 * pairs - old_rates FROM counts
)
SELECT job_name, TIMESTAMPTZ '2025-06-30 12:00:00+00' + to_days(days_in) AS run_at, 'success' AS status, message,
    table_rows
FROM runs
