WITH counts AS (
    SELECT day AS ride_date, count(started_at) AS n_trips
    FROM calendar_days LEFT JOIN typed_trips ON started_at::DATE = day
    GROUP BY day
)
SELECT c.*, avg(c.n_trips) OVER (ORDER BY c.ride_date ROWS 6 PRECEDING) AS avg_7_days,
       avg(c.n_trips) OVER (ORDER BY c.ride_date ROWS 27 PRECEDING) AS avg_28_days,
       earlier.n_trips AS trips_year_before
FROM counts c LEFT JOIN counts earlier ON earlier.ride_date = c.ride_date - 364
