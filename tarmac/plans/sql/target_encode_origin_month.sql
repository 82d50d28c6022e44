-- uses: cleaned_flights
, train AS (SELECT * FROM clean_text WHERE FlightDate < DATE '2020-11-01')
SELECT k.Origin, k.Month, coalesce(s.te, (SELECT avg(Delayed) FROM train)) AS te_origin_month
FROM (SELECT DISTINCT Origin, Month FROM clean_text) k
LEFT JOIN (SELECT Origin, Month, avg(Delayed) AS te FROM train GROUP BY 1, 2) s
  ON k.Origin = s.Origin AND k.Month = s.Month
