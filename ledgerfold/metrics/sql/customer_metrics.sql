-- The twenty features of every client on the as-of date.
WITH dates AS $as_of_date
SELECT * FROM $customer_snapshots
