-- uses: cleaned_flights
SELECT FlightDate, Origin, Dest, ArrDelayMinutes,
    concat_ws(',',
        CASE WHEN FlightDate IS NULL OR FlightDate IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN 'FlightDate' END,
        CASE WHEN Origin IS NULL OR Origin IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN 'Origin' END,
        CASE WHEN Dest IS NULL OR Dest IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN 'Dest' END,
        CASE WHEN ArrDelayMinutes IS NULL OR ArrDelayMinutes IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN 'ArrDelayMinutes' END
    ) AS missing
FROM staged WHERE is_incomplete
