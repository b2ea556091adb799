-- uses: employment_classes
SELECT c.customer_id, e.employer_id, e.salary, e.job_years, e.job_months, e.employer_name, e.work_department,
       coalesce(k.employment_class, 4) AS employment_class,
       e.job_years * 12 + e.job_months AS job_tenure_months
FROM customers c
LEFT JOIN LATERAL (
    SELECT * FROM employments x
    WHERE x.customer_id = c.customer_id AND x.is_enabled = 1
    ORDER BY x.employer_id DESC LIMIT 1
) e ON TRUE
LEFT JOIN employment_classes k ON k.employer_id = e.employer_id
