SELECT *, count(*) AS n_copies FROM typed_trips GROUP BY ALL
