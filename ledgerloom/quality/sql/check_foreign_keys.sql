-- uses: record_references, stored_keys
SELECT record_id, table_name, column_name, parent_table, parent_id AS missing_id
FROM record_references
ANTI JOIN (
    SELECT table_name AS parent_table, id AS parent_id FROM stored_keys
    UNION ALL
    SELECT table_name, sent_id FROM valid_records WHERE write_mode = 'insert'
) USING (parent_table, parent_id)
