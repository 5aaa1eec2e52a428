-- The transactions that have an account and a valid date, copies included.
SELECT * FROM $transactions WHERE account_id IS NOT NULL AND trans_date IS NOT NULL
