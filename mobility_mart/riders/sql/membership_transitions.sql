WITH relations AS (
    SELECT rider_id, NULL::TIMESTAMP AS since, relation(is_member) AS became FROM rider_accounts
    UNION ALL
    SELECT rider_id, changed_at, if(is_deleted, 'Erased', relation(is_member))
    FROM typed_rider_updates
    WHERE rider_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, changed_at ORDER BY update_id DESC) = 1
),
steps AS (
    SELECT *, lag(became, 1, 'New') OVER life AS was
    FROM relations
    WINDOW life AS (PARTITION BY rider_id ORDER BY since NULLS FIRST)
)
SELECT year(since)::INTEGER AS year, month(since)::INTEGER AS month, was, became,
       count(*) AS n_changes, count(DISTINCT rider_id) AS n_riders
FROM steps
WHERE since IS NOT NULL AND was <> became AND (was, became) <> ('New', 'Erased')
GROUP BY ALL
