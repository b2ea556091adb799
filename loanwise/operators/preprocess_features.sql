-- uses: impute_features, target_encode_features
SELECT i.loan_id,
       CAST(i.customer_age AS DOUBLE) AS customer_age_x,
       t.bank_name AS bank_name_x,
       CAST(i.salary AS DOUBLE) AS salary_x,
       t.email_domain AS email_domain_x,
       CAST(i.job_tenure_months AS DOUBLE) AS job_tenure_months_x,
       t.pay_frequency AS pay_frequency_x,
       CAST(i.funded_amount AS DOUBLE) AS funded_amount_x,
       CAST(i.account_age_months AS DOUBLE) AS account_age_months_x,
       t.state AS state_x,
       t.affiliate AS affiliate_x,
       CAST(i.pti AS DOUBLE) AS pti_x
FROM impute_features i JOIN target_encode_features t USING (loan_id)
