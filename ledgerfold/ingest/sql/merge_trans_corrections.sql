-- The transactions after the delivered changes have replaced or joined them.
WITH changes AS (
    SELECT id AS trans_id, field['account_id']::BIGINT AS account_id,
           strptime('20' || field['date'], '%Y%m%d')::DATE AS trans_date, field['type'] AS type,
           field['amount']::DOUBLE AS amount, field['balance']::DOUBLE AS balance
    FROM $delivered_changes
    WHERE table_name = 'trans'
)
SELECT *, if(trans_id IN (SELECT trans_id FROM bank_trans), 'replaced', 'inserted') AS action FROM changes
UNION
SELECT trans_id, account_id, trans_date, type, amount, balance, 'kept'
FROM $transactions ANTI JOIN changes USING (trans_id)
