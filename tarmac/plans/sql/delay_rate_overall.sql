-- uses: cleaned_flights
SELECT CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(Delayed), 0) AS BIGINT) AS late,
       CASE WHEN count(*) > 0 THEN sum(Delayed) / count(*) END AS rate
FROM clean_text
