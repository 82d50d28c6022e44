-- uses: cleaned_flights
SELECT o.Origin, a.code IS NOT NULL AS in_airports
FROM (SELECT DISTINCT Origin FROM clean_text) o LEFT JOIN (SELECT DISTINCT code FROM airports) a ON o.Origin = a.code
ORDER BY o.Origin
