-- uses: base_loans
SELECT b.loan_id, p.payment_id, p.scheduled_payment, p.return_code
FROM base_loans b
LEFT JOIN payments p ON p.loan_id = b.loan_id AND p.period = 1
