WITH shares AS (
    SELECT start_station_id,
           coalesce(payment_amount, 0) / count(*) OVER (PARTITION BY rider_id, year, month) AS share
    FROM timed_trips LEFT JOIN rider_month_spend USING (rider_id, year, month)
    WHERE rider_id IS NOT NULL AND started_at IS NOT NULL AND start_station_id IS NOT NULL
)
SELECT start_station_id, count(*) AS n_trips, sum(share) AS credited_spend
FROM shares
GROUP BY start_station_id
