-- uses: clean_model_inputs, loan_model_inputs
WITH x AS (
    SELECT m.loan_id, m.is_fpd,
           CASE coalesce(c.bank_name, 'CHASE') WHEN 'CHASE' THEN 0.125 WHEN 'CITI' THEN 0.25 END AS bank_name_x,
           coalesce(CASE WHEN isnan(m.pti) THEN NULL ELSE m.pti END, 0.125) AS pti_x
    FROM loan_model_inputs m JOIN clean_model_inputs c USING (loan_id)
),
s AS (
    SELECT *,
           CASE WHEN CAST(pti_x AS FLOAT) < CAST(0.25 AS FLOAT) THEN -1.0 ELSE 0.5 END
         + CASE WHEN bank_name_x IS NULL THEN 0.25
                WHEN CAST(bank_name_x AS FLOAT) < CAST(0.1875 AS FLOAT) THEN -0.5 ELSE 0.25 END AS margin
    FROM x
)
SELECT loan_id, is_fpd, CAST(bank_name_x AS DOUBLE) AS bank_name_x, CAST(pti_x AS DOUBLE) AS pti_x,
       1.0 - 1.0 / (1.0 + exp(-margin)) AS p0,
       1.0 / (1.0 + exp(-margin)) AS p1,
       1000.0 * (1.0 - 1.0 / (1.0 + exp(-margin))) AS score,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM s
