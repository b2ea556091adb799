-- uses: base_loans
SELECT loan_id, dob, funding_date, CAST(year(funding_date) - year(dob) AS INTEGER) AS customer_age
FROM base_loans
