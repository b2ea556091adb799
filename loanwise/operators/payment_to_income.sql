-- uses: base_loans, active_employers
SELECT b.loan_id, p.scheduled_payment, e.salary, b.pay_frequency,
       CASE
         WHEN CAST(e.salary AS DOUBLE) = 0 THEN CAST(p.scheduled_payment AS DOUBLE)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'biweekly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(e.salary AS DOUBLE) * 12.0 / 26.0)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'weekly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(e.salary AS DOUBLE) * 12.0 / 52.0)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'monthly'
           THEN CAST(p.scheduled_payment AS DOUBLE) / CAST(e.salary AS DOUBLE)
         WHEN lower(rtrim(b.pay_frequency, ' ')) = 'twice a month'
           THEN CAST(p.scheduled_payment AS DOUBLE) / (CAST(e.salary AS DOUBLE) * 12.0 / 24.0)
       END AS pti
FROM base_loans b
LEFT JOIN payments p ON p.loan_id = b.loan_id AND p.period = 1
LEFT JOIN active_employers e ON e.customer_id = b.customer_id
