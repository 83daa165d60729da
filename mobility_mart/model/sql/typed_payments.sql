SELECT payment_id, as_date(payment_date) AS payment_date,
       as_money(payment_amount) AS payment_amount, rider_id
FROM payments
