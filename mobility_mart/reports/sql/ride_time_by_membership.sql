WITH totals AS (
    SELECT relation_type, coalesce(sum(t.trip_duration_min), 0) AS trip_duration_min,
           round_even(coalesce(sum(t.trip_duration_min), 0) / 60, 0) AS trip_duration_hour
    FROM trip_star t
    GROUP BY relation_type
)
SELECT *, two_decimals(100 * trip_duration_hour / nullif(sum(trip_duration_hour) OVER (), 0))
              AS share_pct
FROM totals
