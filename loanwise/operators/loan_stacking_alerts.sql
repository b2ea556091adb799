-- uses: base_loans, inquiry_matches
SELECT loan_id, inquiry_id, l.funding_date, i.requested_at,
       date_diff('day', l.funding_date::DATE, i.requested_at::DATE) AS days_after
FROM inquiry_matches JOIN loans l USING (loan_id) JOIN inquiries i USING (inquiry_id)
WHERE date_diff('day', l.funding_date::DATE, i.requested_at::DATE) BETWEEN 6 AND 21
