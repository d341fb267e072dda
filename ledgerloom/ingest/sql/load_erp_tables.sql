-- Every pass decides all inserts again, from the parents that the last pass loaded. The longest chain of
-- references has four tables, so the fourth pass is final.
-- uses: record_references, stored_keys
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, record_id, table_name, sent_id, natural_key, 'undecided' AS outcome
    FROM valid_records WHERE write_mode = 'insert'
    UNION ALL (
        WITH orphans AS (
            SELECT record_id FROM record_references r
            WHERE NOT EXISTS (SELECT 1 FROM stored_keys s WHERE s.table_name = r.parent_table AND s.id = r.parent_id)
                AND NOT EXISTS (
                    SELECT 1 FROM passes p
                    WHERE p.table_name = r.parent_table AND p.sent_id = r.parent_id AND p.outcome = 'loaded'
                )
        ), holders AS (
            SELECT table_name, id, natural_key, NULL AS record_id FROM stored_keys
            UNION ALL
            SELECT table_name, sent_id, natural_key, record_id FROM passes ANTI JOIN orphans USING (record_id)
        ), duplicates AS (
            SELECT p.record_id FROM passes p JOIN holders h ON h.table_name = p.table_name AND h.id = p.sent_id
            WHERE h.record_id IS NULL OR h.record_id < p.record_id
            UNION
            SELECT p.record_id FROM passes p JOIN holders h USING (table_name, natural_key)
            WHERE h.record_id IS NULL OR h.record_id < p.record_id
        )
        SELECT pass + 1, record_id, table_name, sent_id, natural_key,
            CASE
                WHEN record_id IN (SELECT record_id FROM orphans) THEN 'orphan'
                WHEN record_id IN (SELECT record_id FROM duplicates) THEN 'duplicate'
                ELSE 'loaded'
            END
        FROM passes WHERE pass < 4
    )
)
SELECT record_id, table_name, outcome FROM passes WHERE pass = 4
UNION ALL
SELECT record_id, table_name, verdict FROM record_verdicts WHERE verdict <> 'valid' AND write_mode <> 'upsert'
