-- uses: base_loans
SELECT b.loan_id, d.lead_id, d.lead_date, d.bank_behavior_score, d.credit_risk_score
FROM base_loans b
LEFT JOIN leads d
  ON d.applicant_id = b.applicant_id
 AND datediff('day', CAST(d.lead_date AS DATE), CAST(b.funding_date AS DATE)) BETWEEN -5 AND 15
