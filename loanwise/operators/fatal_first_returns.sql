-- uses: base_loans
SELECT b.loan_id, f.n AS fatal_returns, CASE WHEN f.n > 0 THEN 1 ELSE 0 END AS is_fatal
FROM base_loans b,
LATERAL (
    SELECT count(*) AS n
    FROM payments p
    WHERE p.loan_id = b.loan_id
      AND p.period = 1
      AND p.return_code IS NOT NULL
      AND lower(rtrim(p.return_code, ' ')) NOT IN ('r01', 'r99', 'r09')
) f
