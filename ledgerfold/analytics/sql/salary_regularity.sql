-- How steadily each account receives a salary.
WITH salaries AS (
    SELECT * FROM $distinct_ledger WHERE k_symbol = 'SALARY' AND trans_date <= DATE '2026-01-01'
), gaps AS (
    SELECT account_id, trans_date - lag(trans_date) OVER (PARTITION BY account_id ORDER BY trans_date) AS gap
    FROM (SELECT DISTINCT account_id, trans_date FROM salaries)
), rhythm AS (
    SELECT account_id, count(*) AS pay_days, median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days
    FROM gaps
    GROUP BY account_id
)
SELECT account_id, pay_days, median_gap_days, max_gap_days,
       (DATE '2026-01-01' - max(trans_date))::INT AS days_since_last,
       count(DISTINCT partner_ref) AS payer_count, coalesce(sum(amount), 0) / pay_days AS mean_pay
FROM rhythm JOIN salaries USING (account_id)
GROUP BY account_id, pay_days, median_gap_days, max_gap_days
