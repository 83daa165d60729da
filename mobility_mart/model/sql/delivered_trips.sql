-- The typed trips of the delivery in extract_lines.
SELECT fields[1] AS trip_id, fields[2] AS rideable_type,
       as_timestamp(fields[3]) AS started_at, as_timestamp(fields[4]) AS ended_at,
       fields[5] AS start_station_id, fields[6] AS end_station_id, fields[7] AS rider_id
FROM line_fields
WHERE file_name = 'trips.csv' AND NOT is_blank
