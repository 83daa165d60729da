SELECT * FROM gold_trips
