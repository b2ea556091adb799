-- The stream's final result equals batch scoring with the stand-in model.
-- uses: score_golden_model
SELECT * FROM score_golden_model
