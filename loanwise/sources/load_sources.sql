SELECT 'loans' AS table_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count FROM loans
UNION ALL
SELECT 'applicants' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM applicants
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM customers
UNION ALL
SELECT 'employments' AS table_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM employments
UNION ALL
SELECT 'addresses' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM addresses
UNION ALL
SELECT 'bank_accounts' AS table_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM bank_accounts
UNION ALL
SELECT 'leads' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM leads
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM payments
UNION ALL
SELECT 'snapshots' AS table_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM snapshots
UNION ALL
SELECT 'bureau_responses' AS table_name, count(*) AS row_count, CAST(6 AS INTEGER) AS column_count FROM bureau_responses
UNION ALL
SELECT 'inquiries' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM inquiries
UNION ALL
SELECT 'score_requests' AS table_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count FROM score_requests
