-- uses: cleaned_flights, nearest_pairs
, marked AS (
    SELECT c.Origin, c.Delayed,
        CASE WHEN d.prcp >= 10 OR d.wpgt >= 50 THEN 'severe'
             WHEN d.prcp IS NULL AND d.wpgt IS NULL THEN 'unknown' ELSE 'calm' END AS kind
    FROM clean_text c LEFT JOIN daily d ON c.Origin = d.Origin AND c.FlightDate = d.date
)
SELECT Origin, count(*) FILTER (kind = 'severe') AS n_severe, avg(Delayed) FILTER (kind = 'severe') AS rate_severe,
    count(*) FILTER (kind = 'calm') AS n_calm, avg(Delayed) FILTER (kind = 'calm') AS rate_calm,
    count(*) FILTER (kind = 'unknown') AS n_unknown
FROM marked GROUP BY Origin
