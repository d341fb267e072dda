-- uses: latest_exchange_rates, sales_by_day, check_low_stock
WITH counts AS (
    SELECT (SELECT count(*) FROM latest_exchange_rates) AS pairs,
        (SELECT count(*) FROM exchange_rates) AS rates,
        (SELECT count(*) FROM exchange_rates WHERE fetched_at < TIMESTAMPTZ '2025-06-01 02:00:00+00') AS old_rates,
        (SELECT count(*) FROM cron_job_logs WHERE run_at < TIMESTAMPTZ '2025-06-24 02:00:00+00') AS old_logs,
        (SELECT count(*) FROM check_low_stock) AS new_alerts,
        (SELECT count(*) FROM stock_alerts) AS alerts,
        (SELECT count(*) FROM invoices WHERE status = 'pending' AND due_date < DATE '2025-07-01') AS late_invoices,
        (SELECT count(*) FROM invoices) AS all_invoices,
        (SELECT count(*) FROM sales_by_day WHERE summary_date >= DATE '2025-06-24') AS summary_days,
        (SELECT count(*) FROM job_run_details WHERE end_time < TIMESTAMPTZ '2025-06-24 03:00:00+00') AS old_runs,
        (SELECT count(*) FROM job_run_details) AS all_runs
), hourly AS (
    SELECT *, unnest([0, 1, 2, 3]) AS nth FROM counts
), runs(job_name, minutes_in, rows_changed, table_rows) AS (
    SELECT 'job_update_exchange_rates', nth * 60, pairs, rates + (nth + 1) * pairs - if(nth = 3, old_rates, 0)
    FROM hourly
    UNION ALL SELECT 'job_check_low_stock', nth * 60, if(nth = 0, new_alerts, 0), alerts + new_alerts FROM hourly
    UNION ALL SELECT 'job_mark_overdue_invoices', 30, late_invoices, all_invoices FROM counts
    UNION ALL SELECT 'job_daily_sales_summary', 60, summary_days, summary_days FROM counts
    UNION ALL SELECT 'job_cleanup', 120, old_rates + old_logs, rates + 3 * pairs - old_rates FROM counts
    UNION ALL SELECT 'purge_run_details', 180, old_runs, all_runs - old_runs FROM counts
)
SELECT job_name, TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_minutes(minutes_in) AS run_at, rows_changed, table_rows
FROM runs
