-- uses: record_values
SELECT record_id, table_name, column_name, fault, length(sent)::INT AS value_length
FROM record_values WHERE fault IN ('too_long', 'unreadable', 'overflow')
