-- uses: cleaned_flights
SELECT DistanceGroup, CAST(count(*) AS BIGINT) AS n, CAST(sum(Delayed) AS BIGINT) AS late, sum(Delayed) / count(*) AS rate
FROM clean_text GROUP BY DistanceGroup
