-- uses: latest_exchange_rates, sales_by_day, mark_overdue_invoices, check_low_stock
-- uses: cleanup_history, purge_run_details
SELECT job_name, 'success' AS status, rows_changed, replace(wording, '#', rows_changed::TEXT) AS message
FROM (VALUES
    ('job_update_exchange_rates', (SELECT count(*) FROM latest_exchange_rates), 'seeded # new rate rows'),
    ('job_daily_sales_summary', (SELECT count(*) FROM sales_by_day WHERE summary_date >= DATE '2025-06-23'),
        'summary upserted for last 7 days'),
    ('job_mark_overdue_invoices', (SELECT count(*) FROM mark_overdue_invoices WHERE marked),
        '# invoice(s) marked overdue'),
    ('job_check_low_stock', (SELECT count(*) FROM check_low_stock), '# new alert(s)'),
    ('job_cleanup',
        (SELECT count(*) FROM cron_job_logs) + (SELECT count(*) FROM exchange_rates)
            - (SELECT count(*) FROM cleanup_history),
        'old logs and fx history trimmed'),
    ('purge_run_details', (SELECT count(*) FROM job_run_details) - (SELECT count(*) FROM purge_run_details), NULL)
) runs(job_name, rows_changed, wording)
