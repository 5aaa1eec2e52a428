-- The last transaction of each account and day.
SELECT * FROM $ledger
QUALIFY row_number() OVER (PARTITION BY account_id, trans_date ORDER BY trans_id DESC) = 1
