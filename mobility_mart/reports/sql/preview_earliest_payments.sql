SELECT (row_number() OVER (ORDER BY payment_date, payment_id, rider_id, payment_amount))::INTEGER
           AS position,
       *, year(payment_date)::INTEGER AS year, month(payment_date)::INTEGER AS month
FROM typed_payments
QUALIFY position <= 5
