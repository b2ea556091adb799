-- Cleaned model inputs of the loans whose label is known.
-- uses: clean_model_inputs, loan_training_rows
SELECT c.* FROM clean_model_inputs c JOIN loan_training_rows t USING (loan_id)
