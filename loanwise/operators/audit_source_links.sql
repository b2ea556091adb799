SELECT table_name, column_name, parent_table, count(*) AS row_count, count(*) FILTER (ref IS NULL) AS null_rows,
       count(*) FILTER (ref IS NOT NULL AND NOT known) AS orphan_rows,
       count(DISTINCT ref) FILTER (ref IS NOT NULL AND NOT known) AS orphan_values
FROM (
    SELECT 'loans' AS table_name, 'applicant_id' AS column_name, 'applicants' AS parent_table, applicant_id AS ref, applicant_id IN (SELECT applicant_id FROM applicants) AS known FROM loans
    UNION ALL SELECT 'leads' AS table_name, 'applicant_id' AS column_name, 'applicants' AS parent_table, applicant_id AS ref, applicant_id IN (SELECT applicant_id FROM applicants) AS known FROM leads
    UNION ALL SELECT 'bureau_responses' AS table_name, 'applicant_id' AS column_name, 'applicants' AS parent_table, applicant_id AS ref, applicant_id IN (SELECT applicant_id FROM applicants) AS known FROM bureau_responses
    UNION ALL SELECT 'loans' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS ref, customer_id IN (SELECT customer_id FROM customers) AS known FROM loans
    UNION ALL SELECT 'employments' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS ref, customer_id IN (SELECT customer_id FROM customers) AS known FROM employments
    UNION ALL SELECT 'addresses' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS ref, customer_id IN (SELECT customer_id FROM customers) AS known FROM addresses
    UNION ALL SELECT 'bank_accounts' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS ref, customer_id IN (SELECT customer_id FROM customers) AS known FROM bank_accounts
    UNION ALL SELECT 'snapshots' AS table_name, 'customer_id' AS column_name, 'customers' AS parent_table, customer_id AS ref, customer_id IN (SELECT customer_id FROM customers) AS known FROM snapshots
    UNION ALL SELECT 'payments' AS table_name, 'loan_id' AS column_name, 'loans' AS parent_table, loan_id AS ref, loan_id IN (SELECT loan_id FROM loans) AS known FROM payments
    UNION ALL SELECT 'snapshots' AS table_name, 'loan_id' AS column_name, 'loans' AS parent_table, loan_id AS ref, loan_id IN (SELECT loan_id FROM loans) AS known FROM snapshots
)
GROUP BY ALL
