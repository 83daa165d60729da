WITH members AS (
    SELECT count(*) FILTER (fact = 'trips') AS rides,
           count(DISTINCT date_trunc('month', day)) AS active_months,
           coalesce(sum(measure) FILTER (fact = 'payments'), 0) AS paid
    FROM all_facts JOIN rider_accounts USING (rider_id)
    WHERE is_member AND day IS NOT NULL
    GROUP BY rider_id
)
SELECT rides // active_months AS trips_per_month, count(*) AS n_members,
       sum(rides)::BIGINT AS n_trips, sum(paid)::DECIMAL(22, 2) AS spend,
       sum(paid)::DOUBLE / sum(active_months) AS spend_per_member_month
FROM members
GROUP BY ALL
