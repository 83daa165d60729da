WITH updates AS (
    SELECT *
    FROM typed_rider_updates
    QUALIFY row_number() OVER (PARTITION BY rider_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT year, month,
       CASE WHEN u.is_deleted THEN 'Unknown'
            WHEN u.rider_id IS NOT NULL THEN relation(u.is_member)
            WHEN a.rider_id IS NOT NULL THEN relation(a.is_member)
            ELSE 'Unknown' END AS relation_type,
       count(*) AS n_trips, coalesce(sum(mins), 0) AS trip_minutes
FROM timed_trips t
ASOF LEFT JOIN updates u ON t.rider_id = u.rider_id AND t.started_at >= u.changed_at
LEFT JOIN rider_accounts a ON t.rider_id = a.rider_id
WHERE started_at IS NOT NULL
GROUP BY ALL
