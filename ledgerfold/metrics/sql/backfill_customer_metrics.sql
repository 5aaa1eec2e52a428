-- The customer metrics on the first of every month of a year.
WITH dates AS $monthly_dates
SELECT * FROM $customer_snapshots
