SELECT age_at_account_start,
       round_even(coalesce(sum(payment_amount), 0)::DOUBLE, 0)::BIGINT::DOUBLE AS payment_amount
FROM payment_star
WHERE age_at_account_start IS NOT NULL
GROUP BY ALL
