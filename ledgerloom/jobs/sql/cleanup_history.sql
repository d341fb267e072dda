SELECT 'cron_job_logs' AS table_name, id, run_at AS row_time
FROM cron_job_logs WHERE run_at >= TIMESTAMPTZ '2025-06-23 12:00:00+00'
UNION ALL
SELECT 'exchange_rates', id, fetched_at FROM exchange_rates WHERE fetched_at >= TIMESTAMPTZ '2025-05-31 12:00:00+00'
