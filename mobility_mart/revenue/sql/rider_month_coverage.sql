WITH activity AS (
    SELECT rider_id, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
           count(*) FILTER (fact = 'trips') AS rides,
           count(*) FILTER (fact = 'payments') AS charges,
           sum(measure) FILTER (fact = 'payments') AS spend
    FROM all_facts
    WHERE rider_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, count(*) FILTER (rides > 0 AND charges > 0) AS n_both,
       count(*) FILTER (rides = 0) AS n_paid_only, count(*) FILTER (charges = 0) AS n_rode_only,
       coalesce(sum(spend) FILTER (rides = 0), 0)::DECIMAL(22, 2) AS idle_spend,
       coalesce(sum(rides) FILTER (charges = 0), 0)::BIGINT AS unpaid_trips
FROM activity
GROUP BY year, month
