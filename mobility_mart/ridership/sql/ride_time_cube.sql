WITH labelled AS (
    SELECT year::VARCHAR AS y, if(isodow(started_at) <= 5, 'weekday', 'weekend') AS d,
           relation(is_member) AS r,
           CASE WHEN rideable_type IN ('classic_bike', 'electric_bike', 'docked_bike')
                THEN rideable_type ELSE 'other' END AS b,
           rider_id, mins
    FROM timed_trips LEFT JOIN rider_accounts USING (rider_id)
    WHERE started_at IS NOT NULL
)
SELECT coalesce(y, 'all') AS start_year, coalesce(d, 'all') AS day_type,
       coalesce(r, 'all') AS relation_type, coalesce(b, 'all') AS bike_type, count(*) AS n_trips,
       count(DISTINCT rider_id) AS n_riders, coalesce(sum(mins), 0) AS trip_minutes
FROM labelled
GROUP BY CUBE (y, d, r, b)
HAVING count(*) > 0
