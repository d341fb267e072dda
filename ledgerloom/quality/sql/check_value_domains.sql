-- uses: record_values
SELECT table_name, column_name, sent AS bad_value, count(*) AS record_count, min(record_id) AS first_record_id
FROM record_values WHERE fault = 'outside_domain' GROUP BY ALL
