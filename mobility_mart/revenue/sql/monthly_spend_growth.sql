WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(payment_date)), max(payment_date),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM typed_payments
),
totals AS (
    SELECT month_start, coalesce(sum(payment_amount), 0)::DECIMAL(22, 2) AS spend,
           count(DISTINCT rider_id) AS n_payers
    FROM months LEFT JOIN typed_payments ON date_trunc('month', payment_date) = month_start
    GROUP BY month_start
)
SELECT t.*, (t.spend - m.spend)::DOUBLE / nullif(m.spend, 0)::DOUBLE AS month_growth,
       (t.spend - y.spend)::DOUBLE / nullif(y.spend, 0)::DOUBLE AS year_growth
FROM totals t
LEFT JOIN totals m ON m.month_start = t.month_start - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.month_start = t.month_start - INTERVAL 12 MONTH
