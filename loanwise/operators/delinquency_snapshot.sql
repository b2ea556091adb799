-- uses: base_loans
SELECT b.loan_id, s.snapshot_date, s.current_period, s.days_since_due,
       CASE WHEN s.days_since_due > 0 THEN 1 ELSE 0 END AS is_late,
       s.current_period AS snapshot_current_period,
       s.last_balance AS snapshot_balance,
       s.loan_status AS snapshot_status
FROM base_loans b
LEFT JOIN snapshots s
  ON s.customer_id = b.customer_id
 AND CAST(s.snapshot_date AS DATE) = DATE '2022-01-01' - INTERVAL 1 DAY
