SELECT (row_number() OVER (ORDER BY start_time DESC NULLS FIRST, id DESC))::INT AS place, * EXCLUDE (id, end_time)
FROM job_run_details QUALIFY place <= 10
