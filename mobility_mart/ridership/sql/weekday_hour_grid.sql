WITH grid AS (
    SELECT unnest(['Casual', 'Member']) AS relation_type, range::INTEGER AS start_hour
    FROM range(24)
),
starts AS (
    SELECT relation(is_member) AS relation_type, hour(started_at) AS start_hour,
           dayname(started_at) AS day
    FROM typed_trips LEFT JOIN rider_accounts USING (rider_id)
)
SELECT grid.*,
       count(*) FILTER (day = 'Sunday') AS sunday,
       count(*) FILTER (day = 'Monday') AS monday,
       count(*) FILTER (day = 'Tuesday') AS tuesday,
       count(*) FILTER (day = 'Wednesday') AS wednesday,
       count(*) FILTER (day = 'Thursday') AS thursday,
       count(*) FILTER (day = 'Friday') AS friday,
       count(*) FILTER (day = 'Saturday') AS saturday
FROM grid LEFT JOIN starts USING (relation_type, start_hour)
GROUP BY ALL
