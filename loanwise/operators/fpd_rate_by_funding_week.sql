-- uses: base_loans
SELECT CAST(date_trunc('week', l.funding_date) AS DATE) AS week_start, l.affiliate, count(*) AS loans,
       count(*) FILTER (l.is_fpd = 1) AS defaults, count(*) FILTER (l.is_fpd = 1) / count(*) AS fpd_rate
FROM base_loans b JOIN loans l USING (loan_id)
WHERE l.is_fpd IS NOT NULL
GROUP BY ALL
