-- uses: cleaned_flights
SELECT ArrDelayMinutes AS arr_delay, CAST(count(*) AS BIGINT) AS n,
       CAST(CASE WHEN ArrDelayMinutes > 15 THEN 1 ELSE 0 END AS TINYINT) AS delayed_strict,
       CAST(CASE WHEN ArrDelayMinutes >= 15 THEN 1 ELSE 0 END AS TINYINT) AS delayed_inclusive
FROM clean_text GROUP BY 1
