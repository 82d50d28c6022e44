-- Nearest station per airport with coordinates, by haversine distance (R = 6371 km), ties to the lowest id.
WITH dist AS (
    SELECT a.code, s.station,
        2 * 6371.0 * asin(sqrt(least(1.0,
            pow(sin((radians(s.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
    FROM airports a, weather_stations s
    WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
),
nearest AS (
    SELECT code, station, distance_km FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY distance_km, station) AS rk FROM dist
    ) WHERE rk = 1
),
feed AS (
    SELECT CAST(o.time AS DATE) AS date, n.code AS Origin, o.station, o.tavg, o.tmin, o.tmax, o.prcp, o.snow,
        o.wdir, o.wspd, o.wpgt, o.pres, o.tsun, o.fetched_at
    FROM weather_observations o JOIN nearest n ON o.station = n.station
    WHERE o.time >= TIMESTAMP '2020-01-01 00:00:00' AND o.time < TIMESTAMP '2021-01-01 00:00:00'
),
daily AS (
    SELECT date, Origin, CAST(tavg AS FLOAT) AS tavg, CAST(tmin AS FLOAT) AS tmin, CAST(tmax AS FLOAT) AS tmax,
        CAST(prcp AS FLOAT) AS prcp, CAST(snow AS FLOAT) AS snow, CAST(wdir AS FLOAT) AS wdir,
        CAST(wspd AS FLOAT) AS wspd, CAST(wpgt AS FLOAT) AS wpgt, CAST(pres AS FLOAT) AS pres, CAST(tsun AS FLOAT) AS tsun
    FROM (SELECT *, row_number() OVER (PARTITION BY Origin, date ORDER BY fetched_at DESC) AS rk FROM feed) WHERE rk = 1
)
