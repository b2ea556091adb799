-- Eligible loans with their applicant (inner) and customer (left) lookups.
SELECT l.*,
       coalesce(a.migration_type, 'NL') AS migration_type,
       a.app_status,
       replace(a.ssn, '-', '') AS ssn,
       c.pay_frequency,
       c.dob,
       c.emails,
       c.customer_id IS NOT NULL AS has_customer
FROM loans l
JOIN applicants a ON a.applicant_id = l.applicant_id
LEFT JOIN customers c ON c.customer_id = l.customer_id
WHERE lower(rtrim(l.loan_type, ' ')) = 'new loan'
  AND NOT (lower(rtrim(l.loan_status, ' ')) = 'cancelled')
