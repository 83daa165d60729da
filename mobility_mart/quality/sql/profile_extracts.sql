WITH cells AS (
    SELECT 'riders' AS table_name, *
    FROM riders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stations', * FROM stations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trips', * FROM trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
names AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('riders', 'payments', 'stations', 'trips')
)
SELECT table_name, column_name, count(cells.table_name) AS n_rows,
       count(cells.table_name) - count(cell) AS n_null,
       count(cell) FILTER (CASE
           WHEN ends_with(column_name, '_date') THEN as_date(cell) IS NULL
           WHEN ends_with(column_name, '_at') THEN as_timestamp(cell) IS NULL
           WHEN column_name = 'is_member' THEN as_boolean(cell) IS NULL
           WHEN column_name = 'payment_amount' THEN as_money(cell) IS NULL
           WHEN column_name IN ('station_lat', 'station_long') THEN as_float(cell) IS NULL
       END) AS n_unreadable,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
