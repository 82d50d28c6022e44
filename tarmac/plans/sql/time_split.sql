-- uses: cleaned_flights
SELECT FlightDate, Origin, Dest, Delayed, CASE WHEN FlightDate < DATE '2020-11-01' THEN 'train' ELSE 'test' END AS split
FROM clean
