-- Each account's newest entry that has a balance.
SELECT account_id, trans_id, trans_date, balance, posted_at
FROM $ledger
WHERE balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY trans_date DESC, trans_id DESC) = 1
