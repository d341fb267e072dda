SELECT (row_number() OVER (ORDER BY run_at DESC, id DESC))::INT AS place, * FROM cron_job_logs QUALIFY place <= 10
