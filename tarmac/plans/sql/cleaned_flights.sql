-- Cleaned flight rows with the airline as raw text (DuckDB dialect), as a
-- chain of CTEs that the other statements in this folder start from.
WITH staged AS (
    SELECT *,
        (FlightDate IS NULL OR FlightDate IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
         OR Origin IS NULL OR Origin IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
         OR Dest IS NULL OR Dest IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
         OR ArrDelayMinutes IS NULL OR ArrDelayMinutes IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')
        ) AS is_incomplete,
        (coalesce(CASE WHEN isnan(Cancelled) THEN 0 ELSE Cancelled END, 0) <> 0
         OR coalesce(CASE WHEN isnan(Diverted) THEN 0 ELSE Diverted END, 0) <> 0) AS is_flagged,
        CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS flight_day,
        CAST(CASE WHEN regexp_full_match(ArrDelayMinutes, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(ArrDelayMinutes AS DOUBLE) ELSE 0 END AS FLOAT) AS arr_delay
    FROM flight_records
),
clean_text AS (
    SELECT
        flight_day AS FlightDate,
        coalesce(TRY_CAST(Quarter AS TINYINT), 0) AS Quarter,
        CAST(month(flight_day) AS TINYINT) AS Month,
        coalesce(TRY_CAST(DayOfMonth AS TINYINT), 0) AS DayOfMonth,
        CAST(isodow(flight_day) AS TINYINT) AS DayOfWeek,
        IATA_Code_Operating_Airline,
        Origin,
        Dest,
        CAST(coalesce(CASE WHEN isnan(DepDelayMinutes) THEN NULL ELSE DepDelayMinutes END, 0) AS FLOAT) AS DepDelayMinutes,
        TaxiOut, WheelsOff, WheelsOn, TaxiIn,
        arr_delay AS ArrDelayMinutes,
        CRSElapsedTime, ActualElapsedTime, AirTime, Distance, DistanceGroup,
        CAST(coalesce(CASE WHEN isnan(CarrierDelay) THEN NULL ELSE CarrierDelay END, 0) AS FLOAT) AS CarrierDelay,
        CAST(coalesce(CASE WHEN isnan(WeatherDelay) THEN NULL ELSE WeatherDelay END, 0) AS FLOAT) AS WeatherDelay,
        CAST(coalesce(CASE WHEN isnan(NASDelay) THEN NULL ELSE NASDelay END, 0) AS FLOAT) AS NASDelay,
        CAST(coalesce(CASE WHEN isnan(SecurityDelay) THEN NULL ELSE SecurityDelay END, 0) AS FLOAT) AS SecurityDelay,
        CAST(coalesce(CASE WHEN isnan(LateAircraftDelay) THEN NULL ELSE LateAircraftDelay END, 0) AS FLOAT) AS LateAircraftDelay,
        CAST(floor(CRSDepTime / 100) AS TINYINT) AS DepHour,
        CAST(CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS TINYINT) AS Delayed
    FROM staged
    WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NOT NULL
),
airline_codes AS (
    SELECT carrier, CAST(row_number() OVER (ORDER BY carrier) - 1 AS INTEGER) AS code, n
    FROM (SELECT IATA_Code_Operating_Airline AS carrier, count(*) AS n
          FROM clean_text WHERE IATA_Code_Operating_Airline IS NOT NULL GROUP BY 1) d
),
clean AS (
    SELECT c.* REPLACE (CAST(coalesce(a.code, 0) AS INTEGER) AS IATA_Code_Operating_Airline)
    FROM clean_text c LEFT JOIN airline_codes a ON c.IATA_Code_Operating_Airline = a.carrier
)
