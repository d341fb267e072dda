WITH gaps AS (
    SELECT *, coalesce(run_at > lag(run_at) OVER in_job + INTERVAL 90 MINUTES, true) AS opens
    FROM cron_job_logs WHERE status = 'error' WINDOW in_job AS (PARTITION BY job_name ORDER BY run_at, id)
)
SELECT job_name, min(run_at) AS started_at, max(run_at) AS ended_at, count(*) AS errors
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY job_name ORDER BY run_at, id) AS incident FROM gaps)
GROUP BY job_name, incident
