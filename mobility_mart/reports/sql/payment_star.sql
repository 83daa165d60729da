SELECT p.*, year(payment_date)::INTEGER AS CalendarYear, monthname(payment_date) AS CalendarMonth,
       month(payment_date)::INTEGER AS MonthOfYear, quarter(payment_date)::INTEGER AS QuarterOfYear,
       floor((account_start_date - birthday_date) / 365.25)::INTEGER AS age_at_account_start
FROM typed_payments p JOIN typed_riders USING (rider_id)
WHERE in_calendar(payment_date)
