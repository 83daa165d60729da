SELECT station_id, station_name,
       as_float(station_lat) AS station_lat, as_float(station_long) AS station_long
FROM stations
