SELECT rider_id, first_name, last_name, rider_address,
       as_date(birthday_date) AS birthday_date,
       as_date(account_start_date) AS account_start_date,
       as_date(account_end_date) AS account_end_date,
       as_boolean(is_member) AS is_member
FROM riders
