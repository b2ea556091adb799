SELECT employer_id, customer_id, employer_name, work_department,
       CASE
         WHEN starts_with(lower(rtrim(employer_name, ' ')), 'ssi') OR ends_with(lower(rtrim(employer_name, ' ')), 'ssi')
           OR starts_with(lower(rtrim(employer_name, ' ')), 'social') OR contains(lower(rtrim(employer_name, ' ')), 'disab')
           OR contains(lower(rtrim(employer_name, ' ')), 'retire')
           OR starts_with(lower(rtrim(work_department, ' ')), 'ssi') OR starts_with(lower(rtrim(work_department, ' ')), 'social')
           OR contains(lower(rtrim(work_department, ' ')), 'diab') OR starts_with(lower(rtrim(work_department, ' ')), 'retire')
           THEN 1
         WHEN contains(lower(rtrim(employer_name, ' ')), 'no income') OR contains(lower(rtrim(employer_name, ' ')), 'unemploy')
           OR lower(rtrim(employer_name, ' ')) IN ('', 'na', 'n/a')
           THEN 2
         WHEN contains(lower(rtrim(employer_name, ' ')), 'self') THEN 3
         ELSE 4
       END AS employment_class
FROM employments
