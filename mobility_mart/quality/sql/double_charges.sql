SELECT rider_id, payment_date, payment_amount, count(DISTINCT payment_id) AS n_charges,
       min(payment_id) AS first_payment_id,
       (payment_amount * (count(DISTINCT payment_id) - 1))::DECIMAL(22, 2) AS excess_amount
FROM typed_payments
WHERE rider_id IS NOT NULL AND payment_date IS NOT NULL AND payment_amount > 0
GROUP BY rider_id, payment_date, payment_amount
HAVING count(DISTINCT payment_id) > 1
