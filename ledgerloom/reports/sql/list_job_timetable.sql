-- uses: timetabled_jobs
SELECT j.jobname, period AS every_minutes, max(start_time) AS last_started_at,
    last(status ORDER BY start_time, id) AS last_status,
    CASE period
        WHEN 60 THEN TIMESTAMPTZ '2025-06-30 12:00:00+00'
        ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_minutes(minutes_in)
    END AS next_due_at,
    last_started_at IS NULL OR last_started_at < next_due_at - to_minutes(period) AS behind
FROM timetabled_jobs j
LEFT JOIN job_run_details r ON r.jobname = j.jobname AND start_time <= TIMESTAMPTZ '2025-06-30 12:00:00+00'
GROUP BY j.jobname, period, minutes_in
