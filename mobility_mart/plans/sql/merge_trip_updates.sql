WITH latest AS (
    SELECT *
    FROM typed_trip_updates
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id FROM typed_trips ANTI JOIN latest USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM latest WHERE NOT is_deleted
