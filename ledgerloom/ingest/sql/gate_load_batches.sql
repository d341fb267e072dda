-- uses: record_verdicts
SELECT batch_id, count(*) AS record_count, count(*) FILTER (verdict <> 'valid') AS bad_records,
    min(record_id) FILTER (verdict <> 'valid') AS first_bad_record_id, bad_records = 0 AS released
FROM record_verdicts GROUP BY batch_id
