-- uses: cleaned_flights
, kept AS (
    SELECT * FROM staged WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NOT NULL
),
legs AS (
    SELECT flight_day, Tail_Number, CRSDepTime, max(arr_delay) AS delay FROM kept
    WHERE CRSDepTime IS NOT NULL AND Tail_Number NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') GROUP BY 1, 2, 3
),
previous AS (
    SELECT *, lag(delay) OVER (PARTITION BY flight_day, Tail_Number ORDER BY CRSDepTime) AS prev_arr_delay FROM legs
)
SELECT k.flight_day AS FlightDate, k.Tail_Number, k.CRSDepTime, k.Origin, k.Dest, k.arr_delay AS ArrDelayMinutes,
    CAST(k.arr_delay > 15 AS TINYINT) AS Delayed, p.prev_arr_delay
FROM kept k LEFT JOIN previous p
    ON k.flight_day = p.flight_day AND k.Tail_Number = p.Tail_Number AND k.CRSDepTime = p.CRSDepTime
