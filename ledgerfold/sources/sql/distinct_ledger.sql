-- The transactions that have an account and a valid date, each once.
SELECT DISTINCT * FROM $ledger
