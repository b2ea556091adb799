-- uses: clean_model_inputs, fit_fill_values
SELECT loan_id,
       coalesce(CASE WHEN isnan(customer_age) THEN NULL ELSE customer_age END, (SELECT number FROM fit_fill_values WHERE feature = 'customer_age')) AS customer_age,
       coalesce(bank_name, (SELECT text FROM fit_fill_values WHERE feature = 'bank_name')) AS bank_name,
       coalesce(CASE WHEN isnan(salary) THEN NULL ELSE salary END, (SELECT number FROM fit_fill_values WHERE feature = 'salary')) AS salary,
       coalesce(email_domain, (SELECT text FROM fit_fill_values WHERE feature = 'email_domain')) AS email_domain,
       coalesce(CASE WHEN isnan(job_tenure_months) THEN NULL ELSE job_tenure_months END, (SELECT number FROM fit_fill_values WHERE feature = 'job_tenure_months')) AS job_tenure_months,
       coalesce(pay_frequency, (SELECT text FROM fit_fill_values WHERE feature = 'pay_frequency')) AS pay_frequency,
       coalesce(CASE WHEN isnan(funded_amount) THEN NULL ELSE funded_amount END, (SELECT number FROM fit_fill_values WHERE feature = 'funded_amount')) AS funded_amount,
       coalesce(CASE WHEN isnan(account_age_months) THEN NULL ELSE account_age_months END, (SELECT number FROM fit_fill_values WHERE feature = 'account_age_months')) AS account_age_months,
       coalesce(state, (SELECT text FROM fit_fill_values WHERE feature = 'state')) AS state,
       coalesce(affiliate, (SELECT text FROM fit_fill_values WHERE feature = 'affiliate')) AS affiliate,
       coalesce(CASE WHEN isnan(pti) THEN NULL ELSE pti END, (SELECT number FROM fit_fill_values WHERE feature = 'pti')) AS pti
FROM clean_model_inputs
