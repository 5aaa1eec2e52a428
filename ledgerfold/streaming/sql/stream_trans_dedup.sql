-- Every usable transaction exactly once.
SELECT trans_id, account_id, trans_date, type, amount, balance, posted_at FROM $distinct_ledger
