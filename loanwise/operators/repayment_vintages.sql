-- uses: base_loans
WITH vintages AS (
    SELECT l.loan_id, date_trunc('month', l.funding_date)::DATE AS vintage
    FROM base_loans b JOIN loans l USING (loan_id)
), due AS (
    SELECT v.vintage, p.loan_id, p.period, count(*) FILTER (p.return_code IS NULL) = 0 AS missed
    FROM payments p JOIN vintages v USING (loan_id)
    WHERE p.period IS NOT NULL AND p.payment_date < TIMESTAMP '2022-01-01'
    GROUP BY ALL
)
SELECT vintage, period,
       (SELECT count(*) FROM vintages v WHERE v.vintage = d.vintage) AS loans,
       count(*) AS due_loans, count(*) FILTER (missed) AS missed_loans,
       (SELECT count(DISTINCT e.loan_id) FROM due e
        WHERE e.vintage = d.vintage AND e.period <= d.period AND e.missed) AS ever_missed_loans,
       (SELECT count(DISTINCT e.loan_id) FROM due e
        WHERE e.vintage = d.vintage AND e.period <= d.period AND e.missed)
       / (SELECT count(*) FROM vintages v WHERE v.vintage = d.vintage) AS ever_missed_rate
FROM due d
GROUP BY vintage, period
