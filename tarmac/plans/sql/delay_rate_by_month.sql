-- uses: cleaned_flights
SELECT Month, CAST(count(*) AS BIGINT) AS n, 100.0 * sum(Delayed) / count(*) AS delay_rate_pct
FROM clean_text GROUP BY Month
