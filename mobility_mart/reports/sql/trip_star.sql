SELECT trip_id, rider_id, started_at, trip_duration_min, rider_age,
       started_at::DATE AS CalendarDate, (dayofweek(started_at) + 1)::INTEGER AS DayOfWeek,
       dayname(started_at) AS CalendarDay, hour(started_at)::INTEGER AS start_hour,
       is_member, relation(is_member) AS relation_type
FROM reported_trips JOIN typed_riders USING (rider_id)
