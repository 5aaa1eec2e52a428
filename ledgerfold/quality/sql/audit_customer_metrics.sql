-- The plausibility rules that each client's features break.
WITH measured AS (
    SELECT client_id, customer_age_years AS negative_age, customer_tenure_days AS negative_tenure,
           customer_card_recency_days AS negative_card_recency,
           customer_num_accounts - customer_num_owner_accounts - customer_num_disponent_accounts AS unknown_role,
           round(customer_total_txn_amount_30d - customer_credit_txn_amount_30d - customer_debit_txn_amount_30d, 2)
           AS untyped_amount
    FROM $customer_metrics
)
SELECT * FROM measured UNPIVOT (value FOR rule IN (COLUMNS(* EXCLUDE (client_id))))
WHERE CASE rule WHEN 'unknown_role' THEN value > 0 WHEN 'untyped_amount' THEN value <> 0 ELSE value < 0 END
