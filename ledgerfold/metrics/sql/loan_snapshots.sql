-- The loan metrics on each of the caller's dates.
SELECT loan_id, feature_date,
       (feature_date - start_date)::INT AS loan_age_days,
       amount AS loan_amount,
       duration AS loan_duration_months,
       payments AS loan_monthly_payment_amount,
       CASE WHEN duration = 0 THEN 0
            WHEN loan_age_days / 30 < duration THEN loan_age_days / 30 / duration
            WHEN loan_age_days / 30 >= duration THEN 1
       END::DOUBLE AS loan_paid_installment_ratio
FROM $loans JOIN dates ON start_date IS NULL OR start_date <= horizon
