-- uses: cleaned_flights
SELECT FlightDate, Origin, Dest, IATA_Code_Operating_Airline, Month, DayOfWeek, DepHour, DepDelayMinutes, ArrDelayMinutes, Delayed
FROM clean_text
