-- uses: cleaned_flights
SELECT carrier, code, CAST(n AS BIGINT) AS n FROM airline_codes
