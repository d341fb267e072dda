-- The parent ids that valid records name.
-- uses: valid_records
SELECT record_id, table_name, column_name, parent_table, TRY_CAST(text AS BIGINT) AS parent_id
FROM record_values WHERE parent_table IS NOT NULL AND record_id IN (SELECT record_id FROM valid_records)
