SELECT bank_account_id, bank_name, upper(bank_name) AS upper_name,
       CASE
         WHEN contains(upper(bank_name), 'CHAS') THEN 'CHASE'
         WHEN contains(upper(bank_name), 'BANK OF AMERICA') OR contains(upper(bank_name), 'BANKOFAMERICA')
           OR contains(upper(bank_name), 'BANKOF AMERICA') THEN 'BANK OF AMERICA'
         WHEN contains(upper(bank_name), 'WELLS FARGO') THEN 'WELLS FARGO'
         WHEN contains(upper(bank_name), 'PNC') THEN 'PNC'
         WHEN contains(upper(bank_name), 'WACHOVIA') THEN 'WACHOVIA'
         WHEN contains(upper(bank_name), 'WOODFOREST') THEN 'WOODFOREST NATIONAL BANK'
         WHEN contains(upper(bank_name), 'CITI') THEN 'CITI'
         ELSE upper(bank_name)
       END AS canonical_name
FROM bank_accounts
