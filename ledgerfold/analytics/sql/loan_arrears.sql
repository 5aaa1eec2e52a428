-- Per loan, the instalments due in 2025 against those paid.
WITH counted AS (
    SELECT loan_id, payments,
           (SELECT count(*) FROM range(1, 13) months(number)
            WHERE date_diff('month', start_date, make_date(2025, number, 1)) BETWEEN 1 AND duration) AS due_count,
           (SELECT count(DISTINCT trans_id) FROM $ledger t
            WHERE t.account_id = l.account_id AND type = 'DEBIT' AND k_symbol = 'LOAN' AND t.amount = payments
              AND year(trans_date) = 2025 AND trans_date > start_date) AS paid_count
    FROM $loans l
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND duration > 0 AND payments > 0
)
SELECT loan_id, due_count, paid_count, greatest(due_count - paid_count, 0) AS missed_count,
       missed_count * payments AS arrears_amount
FROM counted
