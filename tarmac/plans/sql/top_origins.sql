-- uses: cleaned_flights
SELECT CAST(row_number() OVER (ORDER BY n DESC, Origin) AS INTEGER) AS rank, Origin, n FROM (
    SELECT Origin, CAST(count(*) AS BIGINT) AS n FROM clean_text GROUP BY Origin ORDER BY n DESC, Origin LIMIT 10
)
