-- uses: timetabled_jobs
SELECT jobname, due_at
FROM (
    SELECT *, TIMESTAMPTZ '2025-06-23 00:00:00+00' + to_minutes(unnest(range(minutes_in, 8 * 1440, period))) AS due_at
    FROM timetabled_jobs
) due
WHERE due_at >= TIMESTAMPTZ '2025-06-23 12:00:00+00' AND due_at < TIMESTAMPTZ '2025-06-30 12:00:00+00'
    AND NOT EXISTS (
        SELECT 1 FROM job_run_details r
        WHERE r.jobname = due.jobname AND r.start_time >= due_at AND r.start_time < due_at + to_minutes(period)
    )
