-- uses: loan_features
SELECT loan_id, customer_id, is_fpd,
       CAST(customer_age AS DOUBLE) AS customer_age, bank_name, CAST(salary AS DOUBLE) AS salary,
       email_domain, CAST(job_tenure_months AS DOUBLE) AS job_tenure_months, pay_frequency,
       CAST(funded_amount AS DOUBLE) AS funded_amount, CAST(account_age_months AS DOUBLE) AS account_age_months,
       state, affiliate, pti
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY email_domain ASC NULLS LAST, pti ASC NULLS LAST) AS rn
    FROM loan_features
)
WHERE rn = 1
