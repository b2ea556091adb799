SELECT *
FROM loans
WHERE lower(rtrim(loan_type, ' ')) = 'new loan'
  AND NOT (lower(rtrim(loan_status, ' ')) = 'cancelled')
