-- Three loads of four passes each: the two deliveries, then the orphans. A pass decides the records of its load
-- again, from the parents that are loaded so far.
-- uses: record_references, stored_keys
WITH RECURSIVE deliveries AS (
    SELECT DISTINCT record_id, 1 + (received_at >= TIMESTAMPTZ '2025-06-23 12:00:00+00')::INT AS delivery
    FROM inbound_records WHERE write_mode <> 'upsert'
), passes AS (
    SELECT 0 AS pass, record_id, table_name, sent_id, natural_key, delivery AS load_no, 'undecided' AS outcome
    FROM valid_records JOIN deliveries USING (record_id)
    UNION ALL (
        WITH records AS MATERIALIZED (
            SELECT * REPLACE (CASE WHEN pass = 8 AND outcome = 'orphan' THEN 3 ELSE load_no END AS load_no)
            FROM passes WHERE pass < 12
        ), offered AS MATERIALIZED (
            SELECT * FROM records WHERE load_no = pass // 4 + 1
        ), orphans AS MATERIALIZED (
            SELECT record_id FROM record_references r ANTI JOIN (
                SELECT table_name, id FROM stored_keys
                UNION ALL SELECT table_name, sent_id FROM records WHERE outcome = 'loaded'
            ) p ON p.table_name = r.parent_table AND p.id = r.parent_id
        ), holders AS MATERIALIZED (
            SELECT table_name, id, natural_key, NULL AS record_id FROM stored_keys
            UNION ALL
            SELECT table_name, sent_id, natural_key, NULL FROM records WHERE outcome = 'loaded' AND load_no <= pass // 4
            UNION ALL
            SELECT table_name, sent_id, natural_key, record_id FROM offered ANTI JOIN orphans USING (record_id)
        ), duplicates AS (
            SELECT p.record_id FROM offered p JOIN holders h ON h.table_name = p.table_name AND h.id = p.sent_id
            WHERE h.record_id IS NULL OR h.record_id < p.record_id
            UNION
            SELECT p.record_id FROM offered p JOIN holders h USING (table_name, natural_key)
            WHERE h.record_id IS NULL OR h.record_id < p.record_id
        )
        SELECT pass + 1, record_id, table_name, sent_id, natural_key, load_no,
            CASE
                WHEN load_no <> pass // 4 + 1 THEN outcome
                WHEN record_id IN (SELECT record_id FROM orphans) THEN 'orphan'
                WHEN record_id IN (SELECT record_id FROM duplicates) THEN 'duplicate'
                ELSE 'loaded'
            END
        FROM records
    )
), outcomes AS (
    SELECT record_id, table_name, CASE WHEN load_no = 3 THEN 'orphan' ELSE outcome END AS first_outcome, outcome
    FROM passes WHERE pass = 12
    UNION ALL
    SELECT record_id, table_name, verdict, verdict FROM record_verdicts WHERE verdict <> 'valid'
)
SELECT record_id, table_name, delivery, first_outcome, outcome FROM outcomes JOIN deliveries USING (record_id)
