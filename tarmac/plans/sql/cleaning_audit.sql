-- uses: cleaned_flights
SELECT
    CAST(count(*) AS BIGINT) AS rows_read,
    CAST(count(*) FILTER (WHERE is_incomplete) AS BIGINT) AS dropped_incomplete,
    CAST(count(*) FILTER (WHERE NOT is_incomplete AND is_flagged) AS BIGINT) AS dropped_cancelled_diverted,
    CAST(count(*) FILTER (WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NULL) AS BIGINT) AS dropped_bad_date,
    CAST(count(*) FILTER (WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NOT NULL) AS BIGINT) AS rows_kept,
    avg(CASE WHEN arr_delay > 15 THEN 1.0 ELSE 0.0 END)
        FILTER (WHERE NOT is_incomplete AND NOT is_flagged AND flight_day IS NOT NULL) AS late_rate
FROM staged
