-- uses: base_loans, inquiry_keys, employment_classes
SELECT b.loan_id, b.customer_id, b.applicant_id, b.funded_amount, b.funding_date, b.migration_type,
       b.is_cycled, b.is_fpd, b.is_zpd, b.loan_type, b.source, b.advertisement, b.affiliate, b.app_status, b.ssn,
       s.snapshot_date, s.current_period, s.days_since_due,
       CASE WHEN s.days_since_due > 0 THEN 1 ELSE 0 END AS is_late,
       s.current_period AS snapshot_current_period,
       b.pay_frequency, b.dob, e.email_address,
       emp.salary, emp.employer_name, emp.work_department, emp.job_years, emp.job_months,
       adr.residence_type, adr.state, bank.account_years, bank.account_months, bank.bank_name,
       fr.risk_score, b.principal_paid, b.payments_amount,
       s.last_balance AS snapshot_balance, s.loan_status AS snapshot_status,
       CASE WHEN fat.n > 0 THEN 1 ELSE 0 END AS is_fatal,
       p.scheduled_payment, p.return_code,
       d.lead_date, d.bank_behavior_score, d.credit_risk_score,
       i.inquiry_response,
       CASE WHEN contains(rtrim(e.email_address, ' '), '@')
            THEN regexp_extract(rtrim(e.email_address, ' '), '(?s)^[^@]*@(.*)$', 1)
            ELSE rtrim(e.email_address, ' ') END AS email_domain,
       CAST(year(b.funding_date) - year(b.dob) AS INTEGER) AS customer_age,
       coalesce(k.employment_class, 4) AS employment_class,
       CAST(coalesce(bank.account_years, 0) * 12 + coalesce(bank.account_months, 0) AS INTEGER) AS account_age_months,
       CASE
         WHEN CAST(emp.salary AS DOUBLE) = 0 THEN CAST(p.scheduled_payment AS DOUBLE)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'biweekly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(emp.salary AS DOUBLE) * 12.0 / 26.0)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'weekly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(emp.salary AS DOUBLE) * 12.0 / 52.0)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'monthly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / CAST(emp.salary AS DOUBLE)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'twice a month'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(emp.salary AS DOUBLE) * 12.0 / 24.0)
       END AS pti,
       emp.job_years * 12 + emp.job_months AS job_tenure_months
FROM base_loans b
LEFT JOIN (SELECT customer_id, unnest(emails) AS email_address FROM customers) e ON e.customer_id = b.customer_id
LEFT JOIN leads d
  ON d.applicant_id = b.applicant_id
 AND datediff('day', CAST(d.lead_date AS DATE), CAST(b.funding_date AS DATE)) BETWEEN -5 AND 15
LEFT JOIN LATERAL (
    SELECT count(*) AS n FROM payments q
    WHERE q.loan_id = b.loan_id AND q.period = 1 AND q.return_code IS NOT NULL
      AND lower(rtrim(q.return_code, ' ')) NOT IN ('r01', 'r99', 'r09')
) fat ON TRUE
LEFT JOIN payments p ON p.loan_id = b.loan_id AND p.period = 1
LEFT JOIN snapshots s
  ON s.customer_id = b.customer_id
 AND CAST(s.snapshot_date AS DATE) = DATE '2022-01-01' - INTERVAL 1 DAY
LEFT JOIN LATERAL (
    SELECT risk_score FROM bureau_responses x
    WHERE x.applicant_id = b.applicant_id AND lower(rtrim(x.store_id, ' ')) = '0001'
    ORDER BY response_id DESC LIMIT 1
) fr ON TRUE
LEFT JOIN LATERAL (
    SELECT * FROM employments x
    WHERE x.customer_id = b.customer_id AND x.is_enabled = 1 AND b.has_customer
    ORDER BY x.employer_id DESC LIMIT 1
) emp ON TRUE
LEFT JOIN employment_classes k ON k.employer_id = emp.employer_id
LEFT JOIN LATERAL (
    SELECT * FROM addresses x
    WHERE x.customer_id = b.customer_id AND x.is_enabled = 1 AND b.has_customer
    ORDER BY x.address_id DESC LIMIT 1
) adr ON TRUE
LEFT JOIN LATERAL (
    SELECT * FROM bank_accounts x
    WHERE x.customer_id = b.customer_id AND x.is_enabled = 1 AND b.has_customer
    ORDER BY x.bank_account_id DESC LIMIT 1
) bank ON TRUE
LEFT JOIN inquiry_keys i ON i.ssn_key = rtrim(b.ssn, ' ')
