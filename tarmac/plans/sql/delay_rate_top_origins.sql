-- uses: cleaned_flights
SELECT Origin, n, delay_rate_pct FROM (
    SELECT Origin, CAST(count(*) AS BIGINT) AS n, 100.0 * sum(Delayed) / count(*) AS delay_rate_pct
    FROM clean_text GROUP BY Origin ORDER BY n DESC, Origin ASC LIMIT 10
) ORDER BY Origin
