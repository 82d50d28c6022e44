SELECT station, date, tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun, fetched_at FROM (
    SELECT *, CAST(time AS DATE) AS date,
        row_number() OVER (PARTITION BY station, CAST(time AS DATE) ORDER BY fetched_at DESC) AS rk
    FROM weather_observations
) WHERE rk = 1
