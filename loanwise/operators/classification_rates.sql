-- uses: score_golden_model
WITH c AS (
    SELECT count(*) FILTER (WHERE is_fpd = 1 AND predicted = 1) AS tp,
           count(*) FILTER (WHERE is_fpd = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE is_fpd = 1 AND predicted = 0) AS fn,
           count(*) FILTER (WHERE is_fpd = 0 AND predicted = 0) AS tn
    FROM score_golden_model WHERE is_fpd IS NOT NULL
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN tp + fp + fn + tn > 0 THEN CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy
FROM c
