WITH runs AS (
    SELECT id, start_time, end_time FROM job_run_details WHERE end_time > start_time
), starts AS (
    SELECT a.id, a.start_time, count(*) AS running
    FROM runs a JOIN runs b ON b.start_time <= a.start_time AND a.start_time < b.end_time GROUP BY ALL
)
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS runs_started, max(running) AS peak_running,
    first(start_time ORDER BY running DESC, start_time) AS peak_at
FROM starts GROUP BY hour_start
