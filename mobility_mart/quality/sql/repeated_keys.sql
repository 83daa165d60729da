WITH records AS (
    SELECT 'riders' AS table_name, rider_id AS record_id, [*COLUMNS(*)] AS texts FROM riders
    UNION ALL SELECT 'payments', payment_id, [*COLUMNS(*)] FROM payments
    UNION ALL SELECT 'stations', station_id, [*COLUMNS(*)] FROM stations
    UNION ALL SELECT 'trips', trip_id, [*COLUMNS(*)] FROM trips
)
SELECT table_name, record_id, count(*) AS n_rows, count(DISTINCT texts) AS n_versions
FROM records
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
