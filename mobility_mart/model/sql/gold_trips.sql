SELECT t.*, trip_minutes() AS trip_duration_min,
       floor((DATE '2022-03-01' - birthday_date) / 365)::INTEGER AS rider_age
FROM typed_trips t JOIN typed_riders USING (rider_id)
