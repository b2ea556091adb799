-- uses: loan_model_inputs
SELECT * FROM loan_model_inputs WHERE is_fpd IS NOT NULL
