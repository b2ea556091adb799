-- uses: impute_features, loan_training_rows
WITH t AS (SELECT i.* FROM impute_features i JOIN loan_training_rows USING (loan_id)),
long AS (
    SELECT 'bank_name' AS feature, bank_name AS level FROM t
    UNION ALL SELECT 'email_domain' AS feature, email_domain AS level FROM t
    UNION ALL SELECT 'pay_frequency' AS feature, pay_frequency AS level FROM t
    UNION ALL SELECT 'state' AS feature, state AS level FROM t
    UNION ALL SELECT 'affiliate' AS feature, affiliate AS level FROM t
),
counts AS (SELECT feature, level, count(*) AS c FROM long WHERE level IS NOT NULL GROUP BY feature, level),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY c DESC, level ASC) AS r FROM counts)
SELECT feature, level, r = 1 AS is_mode
FROM ranked
WHERE CAST(c AS DOUBLE) / (SELECT count(*) FROM t) >= 0.01 OR r = 1
