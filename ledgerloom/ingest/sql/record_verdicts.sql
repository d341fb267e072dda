-- Every record once, with its verdict and, in "value", its columns as texts after defaults.
-- uses: record_values
SELECT r.*, value,
    CASE WHEN faults IS NULL THEN 'malformed' WHEN faults > 0 THEN 'invalid' ELSE 'valid' END AS verdict
FROM (SELECT DISTINCT * FROM inbound_records) r
LEFT JOIN (
    SELECT record_id, count(fault) AS faults, map_from_entries(list((column_name, text))) AS value
    FROM record_values GROUP BY record_id
) USING (record_id)
