WITH RECURSIVE pairs AS (
    SELECT base_currency AS a, quote_currency AS b, last(rate ORDER BY fetched_at, id)::DOUBLE AS rate
    FROM exchange_rates WHERE exchange_rates.rate > 0 AND a <> b GROUP BY a, b
), links AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT b, a, 1 / rate FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.a = p.b AND q.b = p.a)
), currencies AS (
    SELECT a AS currency FROM links UNION SELECT 'THB'
), walks(currency, hops) AS (
    SELECT 'THB', 0
    UNION
    SELECT a, hops + 1 FROM walks JOIN links ON b = currency WHERE hops < (SELECT count(*) FROM currencies)
), steps AS (
    SELECT links.* FROM links JOIN walks ON currency = b
    WHERE a <> 'THB' QUALIFY row_number() OVER (PARTITION BY a ORDER BY hops, b) = 1
), paths(currency, hops, next_currency, rate_to_thb) AS (
    SELECT 'THB', 0, NULL::TEXT, 1::DOUBLE
    UNION ALL
    SELECT a, hops + 1, b, rate * rate_to_thb FROM paths JOIN steps ON b = currency
)
SELECT * FROM currencies LEFT JOIN paths USING (currency)
