-- Trips and payments in one list.
SELECT 'trips' AS fact, trip_id AS record_id, rider_id, started_at::DATE AS day,
       mins::DECIMAL(22, 2) AS measure
FROM timed_trips
UNION ALL
SELECT 'payments', payment_id, rider_id, payment_date, payment_amount FROM typed_payments
