-- The loan metrics rebuilt in full over the corrected loans.
WITH changes AS (
    SELECT id AS loan_id, field['date'] AS date, field['amount']::DOUBLE AS amount,
           field['duration']::DOUBLE AS duration, field['payments']::DOUBLE AS payments
    FROM $delivered_changes
    WHERE table_name = 'loan'
), corrected AS (
    SELECT *, if(loan_id IN (SELECT loan_id FROM bank_loan), 'replaced', 'inserted') AS action FROM changes
    UNION ALL
    SELECT loan_id, date, amount, duration, payments, 'kept' FROM bank_loan ANTI JOIN changes USING (loan_id)
), rebuilt AS (
    WITH bank_loan AS (SELECT * FROM corrected)
    SELECT * FROM $loan_metrics
)
SELECT rebuilt.*, action FROM rebuilt JOIN corrected USING (loan_id)
