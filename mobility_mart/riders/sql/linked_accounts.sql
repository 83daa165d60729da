-- Brute force: every direct link, and then every account that each account can reach.
WITH RECURSIVE people AS (
    SELECT rider_id, birthday_date, nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS family,
           nullif(lower(trim(rider_address, ' ')), '') AS address
    FROM typed_riders
    WHERE rider_id IS NOT NULL
),
links AS (
    SELECT a.rider_id AS one, b.rider_id AS other
    FROM people a JOIN people b USING (family, address)
    UNION
    SELECT a.rider_id, b.rider_id FROM people a JOIN people b USING (given, family, birthday_date)
),
reach AS (
    SELECT rider_id, rider_id AS reached FROM people
    UNION
    SELECT rider_id, other FROM reach JOIN links ON reached = one
)
SELECT rider_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY rider_id
