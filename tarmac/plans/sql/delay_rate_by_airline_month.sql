-- uses: cleaned_flights
SELECT IATA_Code_Operating_Airline, Month, CAST(count(*) AS BIGINT) AS n, CAST(sum(Delayed) AS BIGINT) AS late,
       sum(Delayed) / count(*) AS rate
FROM clean GROUP BY 1, 2
