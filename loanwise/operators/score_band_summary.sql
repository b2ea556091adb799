-- uses: score_golden_model
WITH s AS (
    SELECT least(greatest(CAST(floor(score / 100) AS INTEGER), 0), 9) AS band, is_fpd, p1
    FROM score_golden_model
    WHERE score IS NOT NULL
)
SELECT CAST(b.band * 100 AS INTEGER) AS band_low,
       CAST(b.band * 100 + 100 AS INTEGER) AS band_high,
       CAST(count(s.band) AS BIGINT) AS loans,
       CAST(count(s.is_fpd) AS BIGINT) AS labelled,
       CAST(count(CASE WHEN s.is_fpd = 1 THEN 1 END) AS BIGINT) AS defaults,
       CASE WHEN count(s.is_fpd) = 0 THEN NULL
            ELSE CAST(count(CASE WHEN s.is_fpd = 1 THEN 1 END) AS DOUBLE) / count(s.is_fpd) END AS fpd_rate,
       CAST(avg(s.p1) AS DOUBLE) AS mean_p1
FROM (SELECT CAST(range AS INTEGER) AS band FROM range(10)) b
LEFT JOIN s ON s.band = b.band
GROUP BY b.band
