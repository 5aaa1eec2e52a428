-- Four current features for the entities of every request.
WITH dates AS $as_of_date
SELECT request_id, c.client_id IS NOT NULL AS client_found, a.account_id IS NOT NULL AS account_found,
       l.loan_id IS NOT NULL AS loan_found,
       customer_net_cashflow_30d, customer_salary_inflow_30d, account_avg_balance_30d, loan_paid_installment_ratio
FROM feature_requests r
LEFT JOIN $customer_view c ON c.client_id = r.client_id
LEFT JOIN $account_view a ON a.account_id = r.account_id
LEFT JOIN $loan_view l ON l.loan_id = r.loan_id
