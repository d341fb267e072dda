-- uses: record_verdicts
SELECT table_name, write_mode, received_at::DATE AS received_date, count(*) FILTER (verdict = 'valid') AS staged,
    count(*) FILTER (verdict = 'invalid') AS invalid, count(*) FILTER (verdict = 'malformed') AS malformed
FROM record_verdicts GROUP BY ALL
