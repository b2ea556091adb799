-- uses: base_loans
SELECT b.loan_id, r.response_id, r.risk_score
FROM base_loans b
LEFT JOIN LATERAL (
    SELECT response_id, risk_score
    FROM bureau_responses x
    WHERE x.applicant_id = b.applicant_id AND lower(rtrim(x.store_id, ' ')) = '0001'
    ORDER BY response_id DESC
    LIMIT 1
) r ON TRUE
