SELECT t.*, trip_minutes() AS trip_duration_min,
       floor((DATE '2022-03-01' - u.birthday_date) / 365)::INTEGER AS rider_age
FROM typed_trips t JOIN latest_rider_updates u USING (rider_id)
WHERE NOT u.is_deleted AND NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = t.rider_id)
