-- uses: cleaned_flights
SELECT CAST(month(FlightDate) AS TINYINT) AS month, FlightDate, Origin, Dest, IATA_Code_Operating_Airline, ArrDelayMinutes, Delayed
FROM clean_text
