SELECT QuarterOfYear, coalesce(sum(payment_amount), 0)::DOUBLE AS payment_amount
FROM payment_star
GROUP BY ALL
