WITH shifted AS (
    SELECT 'OctToSep' AS fiscal_calendar, payment_date + INTERVAL 3 MONTH AS day, *
    FROM typed_payments
    UNION ALL
    SELECT 'JulToJun', payment_date + INTERVAL 6 MONTH, * FROM typed_payments
),
monthly AS (
    SELECT fiscal_calendar, year(day)::INTEGER AS fiscal_year, month(day)::INTEGER AS fiscal_month,
           count(*) AS n_payments, coalesce(sum(payment_amount), 0)::DECIMAL(22, 2) AS spend
    FROM shifted
    WHERE in_calendar(payment_date)
    GROUP BY ALL
)
SELECT *, (sum(spend) OVER year_so_far)::DECIMAL(22, 2) AS spend_to_date
FROM monthly
WINDOW year_so_far AS (PARTITION BY fiscal_calendar, fiscal_year ORDER BY fiscal_month)
