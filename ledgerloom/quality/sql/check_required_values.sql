-- uses: record_values
SELECT record_id, table_name, column_name, fault AS cause FROM record_values WHERE fault IN ('omitted', 'explicit_null')
