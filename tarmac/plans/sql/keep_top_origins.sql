-- uses: cleaned_flights
SELECT c.* FROM clean c
WHERE c.Origin IN (SELECT Origin FROM clean GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 10)
