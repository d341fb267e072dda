WITH islands AS (
    SELECT *, lead(run_at) OVER in_job AS next_at,
        row_number() OVER in_job - row_number() OVER (PARTITION BY job_name, status ORDER BY run_at, id) AS island
    FROM cron_job_logs WINDOW in_job AS (PARTITION BY job_name ORDER BY run_at, id)
)
SELECT job_name, first(id ORDER BY run_at, id) AS first_id, min(run_at) AS started_at, max(run_at) AS ended_at,
    count(*) AS errors, last(next_at ORDER BY run_at, id) AS recovered_at
FROM islands WHERE status = 'error' GROUP BY job_name, island
