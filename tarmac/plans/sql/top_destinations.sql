-- uses: cleaned_flights
SELECT CAST(row_number() OVER (ORDER BY n DESC, Dest) AS INTEGER) AS rank, Dest, n FROM (
    SELECT Dest, CAST(count(*) AS BIGINT) AS n FROM clean_text GROUP BY Dest ORDER BY n DESC, Dest LIMIT 10
)
