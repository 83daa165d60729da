WITH paid AS (
    SELECT DISTINCT rider_id, date_trunc('month', payment_date)::DATE AS m
    FROM typed_payments
    WHERE rider_id IS NOT NULL AND payment_date IS NOT NULL AND payment_amount > 0
),
islands AS (
    SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY rider_id ORDER BY m) AS run
    FROM paid
)
SELECT rider_id, min(m) AS first_month, max(m) AS last_month, count(*)::INTEGER AS n_months,
       (run - lag(run) OVER (PARTITION BY rider_id ORDER BY run))::INTEGER AS gap_months
FROM islands
GROUP BY rider_id, run
