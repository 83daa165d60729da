SELECT rider_id, year, month, payment_amount, n_of_trips, time_of_trips,
       two_decimals(payment_amount / nullif(n_of_trips, 0)) AS money_per_trip,
       two_decimals(payment_amount / nullif(time_of_trips, 0)) AS money_per_minute
FROM rider_month_spend JOIN rider_month_usage USING (rider_id, year, month)
