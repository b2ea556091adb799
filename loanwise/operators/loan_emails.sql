-- uses: base_loans
SELECT b.loan_id, e.email_address,
       CASE WHEN contains(rtrim(e.email_address, ' '), '@')
            THEN regexp_extract(rtrim(e.email_address, ' '), '(?s)^[^@]*@(.*)$', 1)
            ELSE rtrim(e.email_address, ' ') END AS email_domain
FROM base_loans b
LEFT JOIN (SELECT customer_id, unnest(emails) AS email_address FROM customers) e
  ON e.customer_id = b.customer_id
