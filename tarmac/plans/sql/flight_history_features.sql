-- uses: cleaned_flights
, origins AS (
    SELECT DISTINCT a.Origin, a.FlightDate, (SELECT avg(b.Delayed) FROM clean b
        WHERE b.Origin = a.Origin AND b.FlightDate BETWEEN a.FlightDate - 28 AND a.FlightDate - 1) AS rate
    FROM clean a
),
routes AS (
    SELECT DISTINCT a.Origin, a.Dest, a.FlightDate, (SELECT avg(b.Delayed) FROM clean b
        WHERE b.Origin = a.Origin AND b.Dest = a.Dest AND b.FlightDate BETWEEN a.FlightDate - 28 AND a.FlightDate - 1) AS rate
    FROM clean a
),
airlines AS (
    SELECT DISTINCT a.IATA_Code_Operating_Airline AS code, a.FlightDate, (SELECT avg(b.Delayed) FROM clean b
        WHERE b.IATA_Code_Operating_Airline = a.IATA_Code_Operating_Airline
            AND b.FlightDate BETWEEN a.FlightDate - 28 AND a.FlightDate - 1) AS rate
    FROM clean a
),
hours AS (
    SELECT DISTINCT a.Origin, a.FlightDate, a.DepHour, (SELECT avg(b.DepDelayMinutes) FROM clean b
        WHERE b.Origin = a.Origin AND b.FlightDate = a.FlightDate AND b.DepHour < a.DepHour) AS delay
    FROM clean a
)
SELECT c.FlightDate, c.Origin, c.Dest, c.IATA_Code_Operating_Airline, c.DepHour, c.Delayed,
    o.rate AS origin_rate, r.rate AS route_rate, l.rate AS airline_rate, h.delay AS origin_delay_today
FROM clean c
LEFT JOIN origins o ON c.Origin = o.Origin AND c.FlightDate = o.FlightDate
LEFT JOIN routes r ON c.Origin = r.Origin AND c.Dest = r.Dest AND c.FlightDate = r.FlightDate
LEFT JOIN airlines l ON c.IATA_Code_Operating_Airline = l.code AND c.FlightDate = l.FlightDate
LEFT JOIN hours h ON c.Origin = h.Origin AND c.FlightDate = h.FlightDate AND c.DepHour = h.DepHour
