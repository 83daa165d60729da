SELECT rider_id, year(payment_date)::INTEGER AS year, month(payment_date)::INTEGER AS month,
       coalesce(sum(payment_amount), 0)::DOUBLE AS payment_amount,
       concat(rider_id, year(payment_date), month(payment_date)) AS paymentsbymonth_id
FROM typed_payments
WHERE rider_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY ALL
