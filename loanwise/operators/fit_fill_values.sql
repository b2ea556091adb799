-- uses: clean_training_rows
SELECT 'customer_age' AS feature, median(customer_age) FILTER (WHERE NOT isnan(customer_age)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
UNION ALL
SELECT 'bank_name' AS feature, CAST(NULL AS DOUBLE) AS number,
       (SELECT v FROM (SELECT bank_name AS v, count(*) AS n FROM clean_training_rows WHERE bank_name IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text
UNION ALL
SELECT 'salary' AS feature, median(salary) FILTER (WHERE NOT isnan(salary)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
UNION ALL
SELECT 'email_domain' AS feature, CAST(NULL AS DOUBLE) AS number,
       (SELECT v FROM (SELECT email_domain AS v, count(*) AS n FROM clean_training_rows WHERE email_domain IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text
UNION ALL
SELECT 'job_tenure_months' AS feature, median(job_tenure_months) FILTER (WHERE NOT isnan(job_tenure_months)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
UNION ALL
SELECT 'pay_frequency' AS feature, CAST(NULL AS DOUBLE) AS number,
       (SELECT v FROM (SELECT pay_frequency AS v, count(*) AS n FROM clean_training_rows WHERE pay_frequency IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text
UNION ALL
SELECT 'funded_amount' AS feature, median(funded_amount) FILTER (WHERE NOT isnan(funded_amount)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
UNION ALL
SELECT 'account_age_months' AS feature, median(account_age_months) FILTER (WHERE NOT isnan(account_age_months)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
UNION ALL
SELECT 'state' AS feature, CAST(NULL AS DOUBLE) AS number,
       (SELECT v FROM (SELECT state AS v, count(*) AS n FROM clean_training_rows WHERE state IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text
UNION ALL
SELECT 'affiliate' AS feature, CAST(NULL AS DOUBLE) AS number,
       (SELECT v FROM (SELECT affiliate AS v, count(*) AS n FROM clean_training_rows WHERE affiliate IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS text
UNION ALL
SELECT 'pti' AS feature, median(pti) FILTER (WHERE NOT isnan(pti)) AS number, CAST(NULL AS VARCHAR) AS text FROM clean_training_rows
