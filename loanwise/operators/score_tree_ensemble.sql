-- The stand-in three-tree ensemble over the encoded model matrix.
-- uses: preprocess_features
WITH m AS (
    SELECT loan_id,
           -1.2
         + CASE WHEN pti_x IS NULL OR isnan(pti_x) THEN 0.4
                WHEN CAST(pti_x AS FLOAT) < CAST(0.15 AS FLOAT) THEN
                    CASE WHEN salary_x IS NULL OR isnan(salary_x) THEN 0.1
                         WHEN CAST(salary_x AS FLOAT) < CAST(3000.0 AS FLOAT) THEN 0.1 ELSE -0.3 END
                ELSE 0.4 END
         + CASE WHEN state_x IS NULL OR isnan(state_x) THEN -0.2
                WHEN CAST(state_x AS FLOAT) < CAST(0.2 AS FLOAT) THEN -0.2
                ELSE CASE WHEN customer_age_x IS NULL OR isnan(customer_age_x) THEN 0.05
                          WHEN CAST(customer_age_x AS FLOAT) < CAST(30.0 AS FLOAT) THEN 0.35 ELSE 0.05 END END
         + CASE WHEN affiliate_x IS NULL OR isnan(affiliate_x) THEN 0.2
                WHEN CAST(affiliate_x AS FLOAT) < CAST(0.25 AS FLOAT) THEN -0.15 ELSE 0.2 END AS margin
    FROM preprocess_features
)
SELECT loan_id, margin,
       1.0 - 1.0 / (1.0 + exp(-margin)) AS p0,
       1.0 / (1.0 + exp(-margin)) AS p1,
       1000.0 * (1.0 - 1.0 / (1.0 + exp(-margin))) AS score,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM m
