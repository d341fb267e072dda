SELECT job_name, period_start, count(*) AS runs, count(*) FILTER (status = 'error') AS errors
FROM (SELECT *, date_trunc('hour', run_at) - to_hours(unnest(range(6))) AS period_start FROM cron_job_logs)
GROUP BY job_name, period_start HAVING 2 * errors >= runs
