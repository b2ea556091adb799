-- uses: impute_features, fit_frequent_levels
SELECT loan_id,
       CASE WHEN bank_name IN (SELECT level FROM fit_frequent_levels WHERE feature = 'bank_name') THEN bank_name
            ELSE (SELECT level FROM fit_frequent_levels WHERE feature = 'bank_name' AND is_mode) END AS bank_name,
       CASE WHEN email_domain IN (SELECT level FROM fit_frequent_levels WHERE feature = 'email_domain') THEN email_domain
            ELSE (SELECT level FROM fit_frequent_levels WHERE feature = 'email_domain' AND is_mode) END AS email_domain,
       CASE WHEN pay_frequency IN (SELECT level FROM fit_frequent_levels WHERE feature = 'pay_frequency') THEN pay_frequency
            ELSE (SELECT level FROM fit_frequent_levels WHERE feature = 'pay_frequency' AND is_mode) END AS pay_frequency,
       CASE WHEN state IN (SELECT level FROM fit_frequent_levels WHERE feature = 'state') THEN state
            ELSE (SELECT level FROM fit_frequent_levels WHERE feature = 'state' AND is_mode) END AS state,
       CASE WHEN affiliate IN (SELECT level FROM fit_frequent_levels WHERE feature = 'affiliate') THEN affiliate
            ELSE (SELECT level FROM fit_frequent_levels WHERE feature = 'affiliate' AND is_mode) END AS affiliate
FROM impute_features
