SELECT day::DATE AS day
FROM generate_series(DATE '2013-02-01', DATE '2022-02-01', INTERVAL 1 DAY) days(day)
