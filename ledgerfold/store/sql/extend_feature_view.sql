-- Four months of the transaction count, of which the last two also have the largest debit.
WITH dates AS (SELECT * FROM $monthly_dates WHERE feature_date >= DATE '2025-10-01')
SELECT account_id, feature_date, count(trans_id) AS account_txn_count_30d,
       CASE WHEN feature_date >= DATE '2025-12-01'
            THEN coalesce(max(amount) FILTER (type = 'DEBIT'), 0) END::FLOAT AS account_max_debit_30d
FROM $window_entries
GROUP BY account_id, feature_date
