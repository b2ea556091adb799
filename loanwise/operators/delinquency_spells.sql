WITH seen AS (
    SELECT DISTINCT loan_id, snapshot_date, days_since_due FROM snapshots
), placed AS (
    SELECT *, coalesce(days_since_due > 0, FALSE) AS late,
           row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS place,
           lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS next_at
    FROM seen
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS run FROM placed WHERE late
)
SELECT loan_id, min(snapshot_date) AS started_at, max(snapshot_date) AS last_late_at,
       arg_max_null(next_at, snapshot_date) AS ended_at, count(*) AS late_snapshots, max(days_since_due) AS max_days_late
FROM runs
GROUP BY loan_id, run
