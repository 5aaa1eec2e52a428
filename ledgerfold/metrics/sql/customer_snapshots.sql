-- The customer metrics on each of the caller's dates.
WITH people AS (
    SELECT client_id, unnest((SELECT list(feature_date) FROM dates)) AS feature_date,
           CASE WHEN birth_number[:6] SIMILAR TO '[0-9]{6}'
                THEN try_strptime(if(birth_number[:2] >= '54', '19', '20') || birth_number[:6], '%Y%m%d')::DATE
           END AS born
    FROM bank_client
), roles AS (
    SELECT client_id, count(DISTINCT account_id) AS accounts,
           count(DISTINCT account_id) FILTER (type = 'OWNER') AS owned,
           count(DISTINCT account_id) FILTER (type = 'DISPONENT') AS entrusted
    FROM bank_disp
    GROUP BY client_id
), openings AS (
    SELECT client_id, feature_date, min(opened_date) AS opened
    FROM $holders JOIN $accounts USING (account_id) JOIN dates ON opened_date <= horizon
    GROUP BY client_id, feature_date
), issues AS (
    SELECT client_id, feature_date, count(*) AS card_count, max(issue_date) AS last_issue
    FROM $cards JOIN bank_disp USING (disp_id) JOIN dates ON issue_date IS NULL OR issue_date <= horizon
    GROUP BY client_id, feature_date
), balances AS (
    SELECT client_id, feature_date, avg(balance) AS mean_balance, max(balance) AS max_balance
    FROM $holders JOIN $closing_entries USING (account_id) JOIN dates ON feature_date - trans_date BETWEEN 0 AND 30
    GROUP BY client_id, feature_date
), flows AS (
    SELECT client_id, feature_date, count(*) AS entries, sum(amount) AS turnover, avg(amount) AS mean_amount,
           sum(amount) FILTER (type = 'CREDIT') AS credits, sum(amount) FILTER (type = 'DEBIT') AS debits,
           sum(amount) FILTER (k_symbol = 'SALARY') AS salaries
    FROM $holders JOIN $ledger USING (account_id) JOIN dates ON feature_date - trans_date BETWEEN 0 AND 30
    GROUP BY client_id, feature_date
), debts AS (
    SELECT client_id, feature_date, count(*) AS loan_count, sum(amount) AS lent
    FROM $holders JOIN $loans USING (account_id) JOIN dates ON start_date IS NULL OR start_date <= horizon
    WHERE status IN ('A', 'C')
    GROUP BY client_id, feature_date
), standing AS (
    SELECT client_id, sum(amount) AS ordered FROM $holders JOIN bank_order USING (account_id) GROUP BY client_id
)
SELECT client_id, feature_date,
       floor((feature_date - born) / 365.25)::BIGINT AS customer_age_years,
       (feature_date - opened)::INT AS customer_tenure_days,
       coalesce(accounts, 0) AS customer_num_accounts,
       coalesce(owned, 0) AS customer_num_owner_accounts,
       coalesce(entrusted, 0) AS customer_num_disponent_accounts,
       (card_count IS NOT NULL)::INT AS customer_has_card_flag,
       coalesce(card_count, 0) AS customer_num_cards,
       (feature_date - last_issue)::INT AS customer_card_recency_days,
       coalesce(mean_balance, 0) AS customer_avg_account_balance_30d,
       coalesce(max_balance, 0) AS customer_max_account_balance_30d,
       coalesce(entries, 0) AS customer_total_txn_count_30d,
       coalesce(turnover, 0) AS customer_total_txn_amount_30d,
       coalesce(mean_amount, 0) AS customer_avg_txn_amount_30d,
       coalesce(credits, 0) AS customer_credit_txn_amount_30d,
       coalesce(debits, 0) AS customer_debit_txn_amount_30d,
       coalesce(credits, 0) - coalesce(debits, 0) AS customer_net_cashflow_30d,
       coalesce(salaries, 0) AS customer_salary_inflow_30d,
       coalesce(loan_count, 0) AS customer_loan_count_active,
       coalesce(lent, 0) AS customer_total_loan_amount_active,
       coalesce(ordered, 0) AS customer_standing_order_amount_monthly
FROM people
LEFT JOIN roles USING (client_id)
LEFT JOIN standing USING (client_id)
LEFT JOIN openings USING (client_id, feature_date)
LEFT JOIN issues USING (client_id, feature_date)
LEFT JOIN balances USING (client_id, feature_date)
LEFT JOIN flows USING (client_id, feature_date)
LEFT JOIN debts USING (client_id, feature_date)
