-- The months of 2025 in which a standing order wasn't carried out.
WITH expected AS (
    SELECT DISTINCT order_id, make_date(2025, number, 1) AS month, account_id, amount, partner_ref, number
    FROM bank_order JOIN $accounts USING (account_id)
    JOIN range(1, 13) months(number) ON make_date(2025, number, 1) > opened_date
    WHERE partner_ref IS NOT NULL AND amount IS NOT NULL
), debits AS (
    SELECT *, date_trunc('month', trans_date)::DATE AS month FROM $ledger WHERE type = 'DEBIT'
), missed AS (
    SELECT *, number - row_number() OVER (PARTITION BY order_id ORDER BY number) AS run
    FROM expected ANTI JOIN debits USING (account_id, partner_ref, amount, month)
)
SELECT order_id, month, account_id, amount,
       (row_number() OVER (PARTITION BY order_id, run ORDER BY number))::INT AS missed_in_a_row
FROM missed
