SELECT MonthOfYear, coalesce(sum(payment_amount), 0)::DOUBLE AS payment_amount, CalendarMonth
FROM payment_star
GROUP BY ALL
