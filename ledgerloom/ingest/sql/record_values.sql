-- Every column of every record that is not malformed: the text sent, the text after defaults, and its fault.
-- uses: column_rules
WITH readable AS MATERIALIZED (
    SELECT DISTINCT * FROM inbound_records
    WHERE write_mode IN ('insert', 'upsert') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), cells AS (
    SELECT *, list_contains(json_keys(payload), column_name) AS is_sent,
        json_extract_string(payload, '$.' || column_name) AS sent,
        CASE
            WHEN type IN ('int', 'bigint') THEN '-?\d+'
            WHEN type IN ('price', 'amount', 'rate') THEN '-?\d+(\.\d+)?'
            WHEN type = 'boolean' THEN 'true|false'
            WHEN type = 'date' THEN '\d{4}-\d\d-\d\d'
            WHEN type = 'timestamp' THEN '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        END AS form
    FROM readable JOIN column_rules USING (table_name)
)
SELECT record_id, table_name, column_name, parent_table, sent,
    CASE WHEN is_sent THEN sent WHEN default_text = 'now' THEN received_at::TEXT ELSE default_text END AS text,
    CASE
        WHEN NOT is_sent THEN CASE WHEN required AND default_text IS NULL AND column_name <> 'id' THEN 'omitted' END
        WHEN sent IS NULL THEN CASE WHEN required THEN 'explicit_null' END
        WHEN length(sent) > max_length THEN 'too_long'
        WHEN contains(type, '|') AND NOT list_contains(string_split(type, '|'), sent) THEN 'outside_domain'
        WHEN NOT regexp_full_match(sent, form) THEN 'unreadable'
        WHEN type IN ('date', 'timestamp') AND TRY_CAST(sent AS TIMESTAMPTZ) IS NULL THEN 'unreadable'
        WHEN type = 'int' AND TRY_CAST(sent AS INT) IS NULL
            OR type = 'bigint' AND TRY_CAST(sent AS BIGINT) IS NULL
            OR type = 'price' AND coalesce(abs(TRY_CAST(sent AS DECIMAL(38, 2))) >= 10000000000, true)
            OR type = 'amount' AND coalesce(abs(TRY_CAST(sent AS DECIMAL(38, 2))) >= 1000000000000, true)
            OR type = 'rate' AND coalesce(abs(TRY_CAST(sent AS DECIMAL(38, 6))) >= 1000000000000, true)
            THEN 'overflow'
    END AS fault
FROM cells
