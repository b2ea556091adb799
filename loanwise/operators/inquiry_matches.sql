-- uses: base_loans, inquiry_keys
SELECT b.loan_id, i.inquiry_id, i.inquiry_response
FROM base_loans b
LEFT JOIN inquiry_keys i ON i.ssn_key = rtrim(b.ssn, ' ')
