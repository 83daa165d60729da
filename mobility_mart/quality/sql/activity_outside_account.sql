SELECT fact, record_id, rider_id, day AS activity_date
FROM all_facts f SEMI JOIN riders USING (rider_id)
WHERE day IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM typed_riders r
    WHERE r.rider_id = f.rider_id
      AND day BETWEEN coalesce(account_start_date, day) AND coalesce(account_end_date, day)
)
