-- uses: cleaned_flights
, train_counts AS (
    SELECT Origin, FlightDate, count(*) AS c FROM clean_text WHERE FlightDate < DATE '2020-11-01' GROUP BY 1, 2
),
fallback AS (
    -- median over train rows of their own key's count: expand each key's count c times
    SELECT median(c) AS d FROM (SELECT t.c FROM train_counts t, range(t.c))
)
SELECT k.Origin, k.FlightDate, CAST(coalesce(t.c, f.d) AS DOUBLE) AS origin_day_volume
FROM (SELECT DISTINCT Origin, FlightDate FROM clean_text) k
LEFT JOIN train_counts t ON k.Origin = t.Origin AND k.FlightDate = t.FlightDate
CROSS JOIN fallback f
