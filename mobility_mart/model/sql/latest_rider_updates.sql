SELECT *
FROM typed_rider_updates
WHERE rider_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY changed_at DESC, update_id DESC) = 1
