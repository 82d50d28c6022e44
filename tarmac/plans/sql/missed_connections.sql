-- uses: cleaned_flights
, kept AS (
    SELECT flight_day, IATA_Code_Operating_Airline AS carrier, Origin, Dest, arr_delay,
        CAST(coalesce(CASE WHEN isnan(DepDelayMinutes) THEN NULL ELSE DepDelayMinutes END, 0) AS DOUBLE) AS dep_delay,
        CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departs, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arrives
    FROM staged WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NOT NULL
),
connections AS (
    SELECT i.Dest AS airport, o.departs - i.arrives + o.dep_delay - i.arr_delay < 30 AS missed
    FROM kept i JOIN kept o ON i.flight_day = o.flight_day AND i.carrier = o.carrier AND i.Dest = o.Origin
    WHERE o.Dest <> i.Origin AND i.arrives > i.departs AND o.departs - i.arrives BETWEEN 45 AND 180
)
SELECT airport, count(*) AS n, count(*) FILTER (missed) AS missed, count(*) FILTER (missed) / count(*) AS missed_rate
FROM connections GROUP BY 1
