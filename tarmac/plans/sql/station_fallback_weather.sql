-- uses: nearest_pairs
, in_year AS (
    SELECT * FROM weather_observations WHERE time >= TIMESTAMP '2020-01-01 00:00:00' AND time < TIMESTAMP '2021-01-01 00:00:00'
),
reporting AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY distance_km, station) AS rk
    FROM dist WHERE station IN (SELECT station FROM in_year)
)
SELECT CAST(o.time AS DATE) AS date, r.code AS Origin, r.station, r.distance_km, r.station <> n.station AS fallback,
    o.tavg, o.tmin, o.tmax, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.tsun, o.fetched_at
FROM reporting r JOIN nearest n ON r.code = n.code JOIN in_year o ON o.station = r.station WHERE r.rk = 1
