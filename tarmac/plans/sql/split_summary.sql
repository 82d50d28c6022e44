-- uses: cleaned_flights
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(sum(Delayed) AS BIGINT) AS late, sum(Delayed) / count(*) AS rate
FROM (SELECT *, CASE WHEN FlightDate < DATE '2020-11-01' THEN 'train' ELSE 'test' END AS split FROM clean_text)
GROUP BY split
