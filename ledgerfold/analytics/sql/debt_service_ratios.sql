-- Each owner's instalments and standing orders against the mean income of the last three months.
WITH amounts AS (
    SELECT account_id, 'income' AS kind, amount
    FROM $distinct_ledger
    WHERE type = 'CREDIT' AND k_symbol IN ('SALARY', 'PENSION')
      AND trans_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    UNION ALL SELECT account_id, 'loan', payments FROM bank_loan WHERE status IN ('A', 'C')
    UNION ALL SELECT account_id, 'order', amount FROM (SELECT DISTINCT * FROM bank_order)
)
SELECT client_id, coalesce(sum(amount) FILTER (kind = 'income'), 0) / 3 AS monthly_income,
       coalesce(sum(amount) FILTER (kind = 'loan'), 0) AS loan_payments,
       coalesce(sum(amount) FILTER (kind = 'order'), 0) AS standing_orders,
       CASE WHEN round(monthly_income, 6) > 0 THEN (loan_payments + standing_orders) / monthly_income END
       AS debt_service_ratio
FROM (SELECT DISTINCT client_id, account_id FROM bank_disp WHERE type = 'OWNER') LEFT JOIN amounts USING (account_id)
GROUP BY client_id
