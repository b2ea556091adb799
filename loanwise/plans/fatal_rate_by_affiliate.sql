-- uses: base_loans, fatal_first_returns
SELECT b.affiliate, count(*) AS loans, CAST(sum(f.is_fatal) AS BIGINT) AS fatal_loans,
       CAST(sum(f.is_fatal) AS DOUBLE) / count(*) AS fatal_share
FROM base_loans b
JOIN fatal_first_returns f ON f.loan_id = b.loan_id
GROUP BY b.affiliate
