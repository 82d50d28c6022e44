-- uses: cleaned_flights, nearest_pairs
, flags AS (
    SELECT Origin, flight_day, coalesce(CASE WHEN NOT isnan(Cancelled) THEN Cancelled END, 0) <> 0 AS c,
        coalesce(CASE WHEN NOT isnan(Diverted) THEN Diverted END, 0) <> 0 AS d,
        NOT is_incomplete AND NOT is_flagged AS flown, arr_delay > 15 AS late
    FROM staged WHERE flight_day IS NOT NULL AND Origin NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
),
days AS (
    SELECT Origin, flight_day, count(*) AS scheduled, count(*) FILTER (c) AS cancelled, count(*) FILTER (d AND NOT c) AS diverted,
        count(*) FILTER (flown) AS flown, count(*) FILTER (flown AND late) AS late
    FROM flags GROUP BY 1, 2
)
SELECT s.Origin, s.flight_day AS FlightDate, s.scheduled, s.cancelled, s.diverted, s.flown, s.late,
    w.tavg, w.tmin, w.tmax, w.prcp, w.snow, w.wdir, w.wspd, w.wpgt, w.pres, w.tsun
FROM days s LEFT JOIN daily w ON s.Origin = w.Origin AND s.flight_day = w.date
