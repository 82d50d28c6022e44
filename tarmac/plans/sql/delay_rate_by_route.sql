-- uses: cleaned_flights
SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS n, CAST(sum(Delayed) AS BIGINT) AS late,
       sum(Delayed) / count(*) AS rate, avg(CAST(ArrDelayMinutes AS DOUBLE)) AS mean_arr_delay
FROM clean_text GROUP BY Origin, Dest
