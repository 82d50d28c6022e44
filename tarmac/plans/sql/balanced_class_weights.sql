-- uses: cleaned_flights
, train AS (SELECT * FROM clean_text WHERE FlightDate < DATE '2020-11-01'),
per AS (SELECT Delayed, count(*) AS n_class FROM train GROUP BY 1)
SELECT Delayed, CAST(n_class AS BIGINT) AS n_class,
       (SELECT sum(n_class) FROM per) / ((SELECT count(*) FROM per) * n_class) AS weight
FROM per
