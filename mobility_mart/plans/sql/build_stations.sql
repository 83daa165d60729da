SELECT * FROM typed_stations
