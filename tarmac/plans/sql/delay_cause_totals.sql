-- uses: cleaned_flights
SELECT IATA_Code_Operating_Airline, Month, CAST(count(*) AS BIGINT) AS n, CAST(sum(Delayed) AS BIGINT) AS late_n,
       sum(CAST(CarrierDelay AS DOUBLE)) AS carrier, sum(CAST(WeatherDelay AS DOUBLE)) AS weather,
       sum(CAST(NASDelay AS DOUBLE)) AS nas, sum(CAST(SecurityDelay AS DOUBLE)) AS security,
       sum(CAST(LateAircraftDelay AS DOUBLE)) AS late_aircraft
FROM clean GROUP BY 1, 2
