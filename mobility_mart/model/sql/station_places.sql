SELECT station_id,
       radians(avg(station_lat::DOUBLE)) AS lat, radians(avg(station_long::DOUBLE)) AS lon
FROM typed_stations
WHERE station_id IS NOT NULL AND abs(station_lat) <= 90 AND abs(station_long) <= 180
GROUP BY station_id
