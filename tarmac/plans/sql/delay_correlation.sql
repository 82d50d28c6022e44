-- uses: cleaned_flights
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST(DepDelayMinutes AS DOUBLE)) > 0 AND stddev_pop(CAST(ArrDelayMinutes AS DOUBLE)) > 0
            THEN covar_pop(CAST(DepDelayMinutes AS DOUBLE), CAST(ArrDelayMinutes AS DOUBLE))
                 / (stddev_pop(CAST(DepDelayMinutes AS DOUBLE)) * stddev_pop(CAST(ArrDelayMinutes AS DOUBLE))) END AS pearson
FROM clean_text
