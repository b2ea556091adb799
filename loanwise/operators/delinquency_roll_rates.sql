WITH seen AS (
    SELECT DISTINCT loan_id, snapshot_date, bucket_name FROM snapshots
), moves AS (
    SELECT loan_id, bucket_name AS from_bucket, snapshot_date,
           lead(bucket_name) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS to_bucket,
           lead(snapshot_date) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS next_at
    FROM seen
)
SELECT from_bucket, to_bucket, count(*) AS moves, count(DISTINCT loan_id) AS loans,
       avg(CAST(next_at AS DATE) - CAST(snapshot_date AS DATE)) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS roll_rate
FROM moves
WHERE next_at IS NOT NULL
GROUP BY from_bucket, to_bucket
