SELECT r.id AS run_id, jobname, count(l.id) AS log_rows, count(l.id) FILTER (l.status = 'error') AS error_rows,
    CASE
        WHEN end_time IS NULL THEN 'unfinished'
        WHEN r.status = 'failed' THEN 'failed'
        WHEN error_rows > 0 THEN 'swallowed_error'
        WHEN log_rows = 0 THEN 'unlogged'
        ELSE 'ok'
    END AS verdict
FROM job_run_details r
LEFT JOIN cron_job_logs l
    ON l.job_name = 'job_' || replace(jobname, '-', '_') AND l.run_at BETWEEN start_time AND end_time
GROUP BY r.id, jobname, r.status, end_time
