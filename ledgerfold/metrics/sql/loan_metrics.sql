-- The five features of every loan on the as-of date.
WITH dates AS $as_of_date
SELECT * FROM $loan_snapshots
