-- Brute force over every pair of stations, to check the grid search against.
WITH placed AS (
    SELECT *, (SELECT count(*) FROM trips WHERE start_station_id = station_id) AS departures
    FROM station_places
),
distances AS (
    SELECT a.station_id, a.departures, b.departures AS other_departures, km_from_a_to_b() AS km
    FROM placed a LEFT JOIN placed b ON a.station_id <> b.station_id
)
SELECT station_id, departures, count(*) FILTER (km <= 0.5) AS n_neighbours,
       coalesce(sum(other_departures) FILTER (km <= 0.5), 0)::BIGINT AS neighbour_departures,
       min(km) AS nearest_km
FROM distances
GROUP BY station_id, departures
