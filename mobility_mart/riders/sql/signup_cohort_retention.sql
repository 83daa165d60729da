WITH cohorts AS (
    SELECT rider_id, date_trunc('month', opened_on)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', opened_on)) AS cohort_size
    FROM rider_accounts
    WHERE opened_on IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
       count(DISTINCT rider_id) AS n_active, cohort_size,
       count(DISTINCT rider_id) / cohort_size AS retention
FROM all_facts JOIN cohorts USING (rider_id)
WHERE day >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
