WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station, CAST(time AS DATE) ORDER BY fetched_at DESC) AS rk
        FROM weather_observations
    ) WHERE rk = 1
),
measures AS (SELECT station, tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun FROM latest),
long AS (
    SELECT * FROM measures
    UNPIVOT INCLUDE NULLS (v FOR measure IN (tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun))
),
per_station AS (SELECT measure, station, count(*) AS r, count(v) AS nn FROM long GROUP BY 1, 2)
SELECT measure, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(r) - sum(nn) AS BIGINT) AS n_null,
    (sum(r) - sum(nn)) / sum(r) AS null_share, CAST(count(*) FILTER (WHERE nn = 0) AS BIGINT) AS stations_without_value
FROM per_station GROUP BY measure
