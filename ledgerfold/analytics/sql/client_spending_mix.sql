-- Each client's 30-day debits by purpose.
WITH debits AS (
    SELECT client_id, coalesce(k_symbol, '') AS purpose, if(type = 'DEBIT', amount, NULL) AS amount FROM $client_entries
)
SELECT client_id, coalesce(sum(amount), 0) AS debit_amount,
       coalesce(sum(amount) FILTER (purpose = 'HOUSEHOLD'), 0) AS household_amount,
       coalesce(sum(amount) FILTER (purpose = 'INSURANCE'), 0) AS insurance_amount,
       coalesce(sum(amount) FILTER (purpose = 'LEASING'), 0) AS leasing_amount,
       coalesce(sum(amount) FILTER (purpose = 'LOAN'), 0) AS loan_amount,
       coalesce(sum(amount) FILTER (purpose = 'SHOPPING'), 0) AS shopping_amount,
       coalesce(sum(amount) FILTER (purpose NOT IN ('HOUSEHOLD', 'INSURANCE', 'LEASING', 'LOAN', 'SHOPPING')), 0)
       AS other_amount
FROM debits
GROUP BY client_id
