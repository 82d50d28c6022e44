-- uses: cleaned_flights
SELECT * FROM clean
