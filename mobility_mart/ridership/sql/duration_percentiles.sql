SELECT year, month, relation(is_member) AS relation_type, count(*) AS n_trips,
       list(secs ORDER BY secs)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(secs ORDER BY secs)[(count(*) * 90 + 99) // 100] AS p90_seconds,
       list(secs ORDER BY secs)[(count(*) * 99 + 99) // 100] AS p99_seconds
FROM timed_trips LEFT JOIN rider_accounts USING (rider_id)
WHERE secs IS NOT NULL
GROUP BY ALL
