-- uses: cleaned_flights
, train AS (SELECT * FROM clean_text WHERE FlightDate < DATE '2020-11-01')
SELECT k.Origin, k.Dest, coalesce(s.te, (SELECT avg(Delayed) FROM train)) AS te_route
FROM (SELECT DISTINCT Origin, Dest FROM clean_text) k
LEFT JOIN (SELECT Origin, Dest, avg(Delayed) AS te FROM train GROUP BY 1, 2) s
  ON k.Origin = s.Origin AND k.Dest = s.Dest
