-- uses: base_loans
SELECT loan_id, customer_id, applicant_id, migration_type, app_status, ssn, pay_frequency, dob, has_customer
FROM base_loans
