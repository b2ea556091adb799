-- uses: fold_rare_levels, fit_target_encodings
SELECT loan_id,
       (SELECT value FROM fit_target_encodings e WHERE e.feature = 'bank_name' AND e.level = x.bank_name) AS bank_name,
       (SELECT value FROM fit_target_encodings e WHERE e.feature = 'email_domain' AND e.level = x.email_domain) AS email_domain,
       (SELECT value FROM fit_target_encodings e WHERE e.feature = 'pay_frequency' AND e.level = x.pay_frequency) AS pay_frequency,
       (SELECT value FROM fit_target_encodings e WHERE e.feature = 'state' AND e.level = x.state) AS state,
       (SELECT value FROM fit_target_encodings e WHERE e.feature = 'affiliate' AND e.level = x.affiliate) AS affiliate
FROM fold_rare_levels x
