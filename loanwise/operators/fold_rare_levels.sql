-- uses: impute_features, fit_frequent_levels
SELECT loan_id,
       CASE WHEN bank_name IN (SELECT level FROM fit_frequent_levels WHERE feature = 'bank_name') THEN bank_name ELSE 'rare' END AS bank_name,
       CASE WHEN email_domain IN (SELECT level FROM fit_frequent_levels WHERE feature = 'email_domain') THEN email_domain ELSE 'rare' END AS email_domain,
       CASE WHEN pay_frequency IN (SELECT level FROM fit_frequent_levels WHERE feature = 'pay_frequency') THEN pay_frequency ELSE 'rare' END AS pay_frequency,
       CASE WHEN state IN (SELECT level FROM fit_frequent_levels WHERE feature = 'state') THEN state ELSE 'rare' END AS state,
       CASE WHEN affiliate IN (SELECT level FROM fit_frequent_levels WHERE feature = 'affiliate') THEN affiliate ELSE 'rare' END AS affiliate
FROM impute_features
