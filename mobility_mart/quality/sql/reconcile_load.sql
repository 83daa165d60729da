WITH counted AS (
    SELECT *, (SELECT count(*) FROM riders r WHERE r.rider_id = f.rider_id) AS copies
    FROM all_facts f
)
SELECT fact,
       CASE WHEN copies = 0 THEN 'unknown_rider' WHEN day IS NULL THEN 'no_date'
            WHEN NOT in_calendar(day) THEN 'outside_calendar' ELSE 'reported' END AS outcome,
       count(*) AS n_rows, coalesce(sum(measure), 0)::DECIMAL(22, 2) AS total,
       sum(copies)::BIGINT AS n_joined,
       coalesce(sum(measure * copies), 0)::DECIMAL(22, 2) AS total_joined
FROM counted
GROUP BY ALL
