SELECT job_name, run_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (status = 'error') AS errors,
    errors / runs AS error_rate, max(run_at) FILTER (status = 'success') AS last_success_at,
    last(message ORDER BY run_at, id) FILTER (status = 'error') AS last_error
FROM cron_job_logs GROUP BY job_name, run_date
