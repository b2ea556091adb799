SELECT c.customer_id, a.address_id, a.state, a.residence_type
FROM customers c
LEFT JOIN LATERAL (
    SELECT * FROM addresses x
    WHERE x.customer_id = c.customer_id AND x.is_enabled = 1
    ORDER BY x.address_id DESC LIMIT 1
) a ON TRUE
