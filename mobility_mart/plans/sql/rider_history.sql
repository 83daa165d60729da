WITH states AS (
    SELECT rider_id, NULL::TIMESTAMP AS valid_from, relation(is_member) AS relation_type,
           rider_address
    FROM rider_accounts
    UNION ALL
    SELECT rider_id, changed_at, if(is_deleted, 'erased', relation(is_member)),
           if(is_deleted, NULL, rider_address)
    FROM typed_rider_updates
    WHERE rider_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM states
    WINDOW life AS (PARTITION BY rider_id ORDER BY valid_from NULLS FIRST)
    QUALIFY relation_type IS DISTINCT FROM lag(relation_type) OVER life
         OR rider_address IS DISTINCT FROM lag(rider_address) OVER life
)
SELECT rider_id, (count(nullif(relation_type, 'erased')) OVER life)::INTEGER AS version,
       relation_type, rider_address, valid_from, lead(valid_from) OVER life AS valid_to,
       lead(valid_from) OVER life IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY rider_id ORDER BY valid_from NULLS FIRST)
QUALIFY relation_type <> 'erased'
