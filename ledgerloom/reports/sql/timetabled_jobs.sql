-- The job names in the run history that the timetable applies to, with their period and offset in minutes.
SELECT DISTINCT jobname, period, minutes_in
FROM job_run_details
JOIN (VALUES
    ('update-exchange-rates', 60, 0), ('daily-sales-summary', 1440, 60), ('mark-overdue-invoices', 1440, 30),
    ('check-low-stock', 60, 0), ('cleanup', 1440, 120), ('purge-cron-run-details', 1440, 180)
) timetable(job, period, minutes_in) ON regexp_full_match(jobname, job || '(-s[0-9]+)?')
