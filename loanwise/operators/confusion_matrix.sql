-- uses: score_golden_model
SELECT g.actual, g.predicted, CAST(count(s.loan_id) AS BIGINT) AS rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN score_golden_model s ON s.is_fpd = g.actual AND s.predicted = g.predicted
GROUP BY g.actual, g.predicted
