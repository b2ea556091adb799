-- The stand-in scores take few distinct values, each in its own bin, so the binned area is exact here.
-- uses: score_golden_model, roc_auc
SELECT * FROM roc_auc
