SELECT FlightDate, IATA_Code_Operating_Airline, Flight_Number_Operating_Airline, Origin, Dest, CRSDepTime, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM flight_records GROUP BY ALL)
WHERE copies >= 2
