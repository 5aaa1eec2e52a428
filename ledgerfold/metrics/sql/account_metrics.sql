-- The five features of every account on the as-of date.
WITH dates AS $as_of_date
SELECT * FROM $account_snapshots
