-- uses: base_loans, inquiry_keys
SELECT loan_id, n_emails, n_leads, n_first_payments, n_snapshots, n_inquiries,
       n_emails * n_leads * n_first_payments * n_snapshots * n_inquiries AS feature_rows
FROM (
    SELECT b.loan_id,
           CAST(greatest(coalesce(len(b.emails), 0), 1) AS BIGINT) AS n_emails,
           CAST(greatest((SELECT count(*) FROM leads d WHERE d.applicant_id = b.applicant_id
                 AND datediff('day', CAST(d.lead_date AS DATE), CAST(b.funding_date AS DATE)) BETWEEN -5 AND 15), 1) AS BIGINT) AS n_leads,
           CAST(greatest((SELECT count(*) FROM payments p WHERE p.loan_id = b.loan_id AND p.period = 1), 1) AS BIGINT) AS n_first_payments,
           CAST(greatest((SELECT count(*) FROM snapshots s WHERE s.customer_id = b.customer_id
                 AND CAST(s.snapshot_date AS DATE) = DATE '2021-12-31'), 1) AS BIGINT) AS n_snapshots,
           CAST(greatest((SELECT count(*) FROM inquiry_keys i WHERE i.ssn_key = rtrim(b.ssn, ' ')), 1) AS BIGINT) AS n_inquiries
    FROM base_loans b
)
