SELECT * FROM job_run_details WHERE end_time IS NULL OR end_time >= TIMESTAMPTZ '2025-06-23 12:00:00+00'
