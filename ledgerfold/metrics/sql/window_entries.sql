-- Every account on each of the caller's dates, joined to the transactions of its 30-day window, if any.
SELECT a.account_id, feature_date, t.* EXCLUDE (account_id)
FROM (SELECT account_id, unnest((SELECT list(feature_date) FROM dates)) AS feature_date FROM bank_account) a
LEFT JOIN $ledger t ON t.account_id = a.account_id AND feature_date - trans_date BETWEEN 0 AND 30
