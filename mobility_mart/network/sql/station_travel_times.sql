WITH RECURSIVE legs AS (
    SELECT start_station_id AS src, end_station_id AS dst, count(*) AS n,
           quantile_disc(secs, 0.5) AS secs
    FROM timed_trips t
    WHERE start_station_id <> end_station_id AND t.secs > 0
    GROUP BY ALL
),
best(station_id, travel_seconds, n_legs) USING KEY (station_id) AS (
    (SELECT src, 0::BIGINT, 0 FROM legs GROUP BY src ORDER BY sum(n) DESC, src LIMIT 1)
    UNION ALL
    (SELECT DISTINCT ON (dst) dst, b.travel_seconds + secs, b.n_legs + 1
     FROM best b
     JOIN legs ON src = b.station_id
     LEFT JOIN recurring.best known ON known.station_id = dst
     WHERE known.station_id IS NULL
        OR (b.travel_seconds + secs, b.n_legs + 1) < (known.travel_seconds, known.n_legs)
     ORDER BY 1, 2, 3)
)
SELECT * FROM best
