WITH riding AS (
    SELECT rider_id, count(*) AS n, sum(mins) AS mins, min(started_at) AS first_ride_at,
           max(started_at) AS last_ride_at
    FROM timed_trips
    GROUP BY rider_id
),
usual AS (
    SELECT rider_id, start_station_id
    FROM trips
    WHERE start_station_id IS NOT NULL
    GROUP BY rider_id, start_station_id
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY count(*) DESC, start_station_id) = 1
),
paying AS (
    SELECT rider_id, count(*) AS n, sum(payment_amount) AS paid
    FROM typed_payments
    GROUP BY rider_id
)
SELECT rider_id, relation(is_member) AS relation_type, coalesce(riding.n, 0) AS n_trips,
       coalesce(mins, 0) AS trip_minutes, first_ride_at, last_ride_at,
       start_station_id AS usual_station_id, coalesce(paying.n, 0) AS n_payments,
       coalesce(paid, 0)::DECIMAL(22, 2) AS spend
FROM rider_accounts
LEFT JOIN riding USING (rider_id)
LEFT JOIN usual USING (rider_id)
LEFT JOIN paying USING (rider_id)
