WITH totals AS (
    SELECT rider_id, coalesce(sum(payment_amount), 0)::DECIMAL(22, 2) AS spend
    FROM typed_payments
    WHERE rider_id IS NOT NULL
    GROUP BY rider_id
)
SELECT *, row_number() OVER ranking AS place,
       (1 + 10 * (row_number() OVER ranking - 1) // count(*) OVER ())::INTEGER AS decile,
       (sum(spend) OVER ranking)::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS running_share
FROM totals
WINDOW ranking AS (ORDER BY spend DESC, rider_id)
