-- uses: base_loans, inquiry_keys
SELECT b.loan_id, r.response_id, r.risk_score,
       (SELECT count(*) FROM inquiry_keys k JOIN inquiries i USING (inquiry_id)
        WHERE k.ssn_key = rtrim(b.ssn, ' ') AND i.requested_at <= b.funding_date) AS inquiries,
       (SELECT count(*) FROM loans l
        WHERE l.customer_id = b.customer_id AND l.funding_date < b.funding_date) AS earlier_loans,
       (SELECT count(*) FROM loans l
        WHERE l.customer_id = b.customer_id AND l.is_fpd = 1
          AND l.funding_date < b.funding_date - INTERVAL 21 DAY) AS earlier_defaults
FROM base_loans b
LEFT JOIN LATERAL (
    SELECT response_id, risk_score
    FROM bureau_responses x
    WHERE x.applicant_id = b.applicant_id AND lower(rtrim(x.store_id, ' ')) = '0001' AND x.created_at <= b.funding_date
    ORDER BY response_id DESC
    LIMIT 1
) r ON TRUE
