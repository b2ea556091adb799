-- uses: fold_rare_levels, loan_training_rows
WITH t AS (SELECT f.*, r.is_fpd FROM fold_rare_levels f JOIN loan_training_rows r USING (loan_id)),
long AS (
    SELECT 'bank_name' AS feature, bank_name AS level, is_fpd FROM t
    UNION ALL SELECT 'email_domain' AS feature, email_domain AS level, is_fpd FROM t
    UNION ALL SELECT 'pay_frequency' AS feature, pay_frequency AS level, is_fpd FROM t
    UNION ALL SELECT 'state' AS feature, state AS level, is_fpd FROM t
    UNION ALL SELECT 'affiliate' AS feature, affiliate AS level, is_fpd FROM t
),
means AS (SELECT feature, level, avg(is_fpd) AS value FROM long WHERE level IS NOT NULL GROUP BY feature, level)
SELECT feature, level, CAST(value AS DOUBLE) AS value FROM means
UNION ALL
SELECT f.feature, 'rare', (SELECT CAST(avg(is_fpd) AS DOUBLE) FROM t)
FROM (VALUES ('bank_name'), ('email_domain'), ('pay_frequency'), ('state'), ('affiliate')) f(feature)
WHERE NOT EXISTS (SELECT 1 FROM means m WHERE m.feature = f.feature AND m.level = 'rare')
