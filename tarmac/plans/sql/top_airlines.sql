-- uses: cleaned_flights
SELECT CAST(row_number() OVER (ORDER BY n DESC, IATA_Code_Operating_Airline) AS INTEGER) AS rank,
       IATA_Code_Operating_Airline, n, delay_rate FROM (
    SELECT IATA_Code_Operating_Airline, CAST(count(*) AS BIGINT) AS n, avg(Delayed) AS delay_rate
    FROM clean GROUP BY 1 ORDER BY n DESC, IATA_Code_Operating_Airline LIMIT 10
)
