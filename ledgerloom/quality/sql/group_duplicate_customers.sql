WITH RECURSIVE contacts AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM customers WHERE contains(email, '@')
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM customers WHERE length(contact) >= 7
), reachable(customer_id, other_id) AS (
    SELECT id, id FROM customers
    UNION
    SELECT customer_id, b.id FROM reachable JOIN contacts a ON a.id = other_id JOIN contacts b USING (contact)
)
SELECT customer_id, min(id) AS group_id, count(*) AS group_size, sum(credit_limit)::DECIMAL(24, 2) AS group_credit_limit
FROM reachable JOIN customers ON id = other_id GROUP BY customer_id
