-- uses: base_loans, latest_bureau_scores, loan_lead_matches
WITH latest_lead AS (
    SELECT * FROM loan_lead_matches
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY lead_date DESC NULLS LAST, lead_id DESC) = 1
), scores AS (
    SELECT l.is_fpd, unnest(['risk_score', 'bank_behavior_score', 'credit_risk_score']) AS vendor_score,
           unnest([s.risk_score, m.bank_behavior_score, m.credit_risk_score]) AS score
    FROM base_loans b JOIN loans l USING (loan_id)
    JOIN latest_bureau_scores s USING (loan_id) JOIN latest_lead m USING (loan_id)
    WHERE l.is_fpd IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY vendor_score, score IS NULL ORDER BY score DESC)
              + (count(*) OVER (PARTITION BY vendor_score, score) - 1) / 2 AS place
    FROM scores
)
SELECT vendor_score, count(*) AS loans, count(score) AS scored_loans,
       count(*) FILTER (is_fpd = 1 AND score IS NOT NULL) AS defaults,
       CASE WHEN count(*) FILTER (is_fpd = 1 AND score IS NOT NULL) > 0 AND count(*) FILTER (is_fpd = 0 AND score IS NOT NULL) > 0
            THEN (sum(place) FILTER (is_fpd = 1 AND score IS NOT NULL)
                  - count(*) FILTER (is_fpd = 1 AND score IS NOT NULL) * (count(*) FILTER (is_fpd = 1 AND score IS NOT NULL) + 1) / 2)
                 / (count(*) FILTER (is_fpd = 1 AND score IS NOT NULL) * count(*) FILTER (is_fpd = 0 AND score IS NOT NULL))
       END AS auc
FROM ranked
GROUP BY vendor_score
