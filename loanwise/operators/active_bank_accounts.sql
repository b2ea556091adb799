SELECT c.customer_id, b.bank_account_id, b.bank_name, b.account_years, b.account_months,
       CAST(coalesce(b.account_years, 0) * 12 + coalesce(b.account_months, 0) AS INTEGER) AS account_age_months
FROM customers c
LEFT JOIN LATERAL (
    SELECT * FROM bank_accounts x
    WHERE x.customer_id = c.customer_id AND x.is_enabled = 1
    ORDER BY x.bank_account_id DESC LIMIT 1
) b ON TRUE
