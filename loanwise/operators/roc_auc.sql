-- uses: score_golden_model
WITH s AS (SELECT p1, is_fpd FROM score_golden_model WHERE is_fpd IS NOT NULL),
g AS (SELECT p1, count(*) FILTER (WHERE is_fpd = 1) AS pos, count(*) FILTER (WHERE is_fpd = 0) AS neg FROM s GROUP BY p1),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p1 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
tot AS (SELECT coalesce(sum(pos), 0) AS p, coalesce(sum(neg), 0) AS n FROM g)
SELECT CASE WHEN p > 0 AND n > 0 THEN (SELECT sum(pos * (below + neg / 2.0)) FROM c) / (p * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM tot
