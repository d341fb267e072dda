WITH grid AS (
    SELECT *, TIMESTAMPTZ '2025-05-31 12:00:00+00' + to_hours(unnest(range(721))) AS at_time
    FROM (SELECT DISTINCT base_currency, quote_currency FROM exchange_rates)
), quotes AS (
    SELECT base_currency, quote_currency, fetched_at, arg_max(rate, id) AS rate FROM exchange_rates GROUP BY ALL
)
SELECT g.*, rate, fetched_at, fetched_at IS NULL OR fetched_at < at_time - INTERVAL 1 HOUR AS stale
FROM grid g ASOF LEFT JOIN quotes q
    ON q.base_currency = g.base_currency AND q.quote_currency = g.quote_currency AND at_time >= fetched_at
