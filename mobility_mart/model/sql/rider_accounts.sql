SELECT rider_id, coalesce(bool_or(is_member), false) AS is_member,
       min(birthday_date) AS birthday_date, min(rider_address) AS rider_address,
       min(account_start_date) AS opened_on, max(account_end_date) AS closed_on
FROM typed_riders
WHERE rider_id IS NOT NULL
GROUP BY rider_id
