-- uses: cleaned_flights, nearest_pairs
, joined AS (
    SELECT c.*,
        o.tavg, o.tmin, o.tmax, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.tsun,
        d.tavg AS dest_tavg, d.tmin AS dest_tmin, d.tmax AS dest_tmax, d.prcp AS dest_prcp, d.snow AS dest_snow, d.wdir AS dest_wdir, d.wspd AS dest_wspd, d.wpgt AS dest_wpgt, d.pres AS dest_pres, d.tsun AS dest_tsun
    FROM clean c
    LEFT JOIN daily o ON c.FlightDate = o.date AND c.Origin = o.Origin
    LEFT JOIN daily d ON c.FlightDate = d.date AND c.Dest = d.Origin
),
m1 AS (SELECT Month, median(CAST(tavg AS DOUBLE)) AS tavg, median(CAST(tmin AS DOUBLE)) AS tmin, median(CAST(tmax AS DOUBLE)) AS tmax, median(CAST(prcp AS DOUBLE)) AS prcp, median(CAST(snow AS DOUBLE)) AS snow, median(CAST(wdir AS DOUBLE)) AS wdir, median(CAST(wspd AS DOUBLE)) AS wspd, median(CAST(wpgt AS DOUBLE)) AS wpgt, median(CAST(pres AS DOUBLE)) AS pres, median(CAST(tsun AS DOUBLE)) AS tsun, median(CAST(dest_tavg AS DOUBLE)) AS dest_tavg, median(CAST(dest_tmin AS DOUBLE)) AS dest_tmin, median(CAST(dest_tmax AS DOUBLE)) AS dest_tmax, median(CAST(dest_prcp AS DOUBLE)) AS dest_prcp, median(CAST(dest_snow AS DOUBLE)) AS dest_snow, median(CAST(dest_wdir AS DOUBLE)) AS dest_wdir, median(CAST(dest_wspd AS DOUBLE)) AS dest_wspd, median(CAST(dest_wpgt AS DOUBLE)) AS dest_wpgt, median(CAST(dest_pres AS DOUBLE)) AS dest_pres, median(CAST(dest_tsun AS DOUBLE)) AS dest_tsun FROM joined GROUP BY Month),
f1 AS (SELECT j.* REPLACE (coalesce(j.tavg, CAST(m1.tavg AS FLOAT)) AS tavg, coalesce(j.tmin, CAST(m1.tmin AS FLOAT)) AS tmin, coalesce(j.tmax, CAST(m1.tmax AS FLOAT)) AS tmax, coalesce(j.prcp, CAST(m1.prcp AS FLOAT)) AS prcp, coalesce(j.snow, CAST(m1.snow AS FLOAT)) AS snow, coalesce(j.wdir, CAST(m1.wdir AS FLOAT)) AS wdir, coalesce(j.wspd, CAST(m1.wspd AS FLOAT)) AS wspd, coalesce(j.wpgt, CAST(m1.wpgt AS FLOAT)) AS wpgt, coalesce(j.pres, CAST(m1.pres AS FLOAT)) AS pres, coalesce(j.tsun, CAST(m1.tsun AS FLOAT)) AS tsun, coalesce(j.dest_tavg, CAST(m1.dest_tavg AS FLOAT)) AS dest_tavg, coalesce(j.dest_tmin, CAST(m1.dest_tmin AS FLOAT)) AS dest_tmin, coalesce(j.dest_tmax, CAST(m1.dest_tmax AS FLOAT)) AS dest_tmax, coalesce(j.dest_prcp, CAST(m1.dest_prcp AS FLOAT)) AS dest_prcp, coalesce(j.dest_snow, CAST(m1.dest_snow AS FLOAT)) AS dest_snow, coalesce(j.dest_wdir, CAST(m1.dest_wdir AS FLOAT)) AS dest_wdir, coalesce(j.dest_wspd, CAST(m1.dest_wspd AS FLOAT)) AS dest_wspd, coalesce(j.dest_wpgt, CAST(m1.dest_wpgt AS FLOAT)) AS dest_wpgt, coalesce(j.dest_pres, CAST(m1.dest_pres AS FLOAT)) AS dest_pres, coalesce(j.dest_tsun, CAST(m1.dest_tsun AS FLOAT)) AS dest_tsun) FROM joined j LEFT JOIN m1 ON j.Month = m1.Month),
m2 AS (SELECT median(CAST(tavg AS DOUBLE)) AS tavg, median(CAST(tmin AS DOUBLE)) AS tmin, median(CAST(tmax AS DOUBLE)) AS tmax, median(CAST(prcp AS DOUBLE)) AS prcp, median(CAST(snow AS DOUBLE)) AS snow, median(CAST(wdir AS DOUBLE)) AS wdir, median(CAST(wspd AS DOUBLE)) AS wspd, median(CAST(wpgt AS DOUBLE)) AS wpgt, median(CAST(pres AS DOUBLE)) AS pres, median(CAST(tsun AS DOUBLE)) AS tsun, median(CAST(dest_tavg AS DOUBLE)) AS dest_tavg, median(CAST(dest_tmin AS DOUBLE)) AS dest_tmin, median(CAST(dest_tmax AS DOUBLE)) AS dest_tmax, median(CAST(dest_prcp AS DOUBLE)) AS dest_prcp, median(CAST(dest_snow AS DOUBLE)) AS dest_snow, median(CAST(dest_wdir AS DOUBLE)) AS dest_wdir, median(CAST(dest_wspd AS DOUBLE)) AS dest_wspd, median(CAST(dest_wpgt AS DOUBLE)) AS dest_wpgt, median(CAST(dest_pres AS DOUBLE)) AS dest_pres, median(CAST(dest_tsun AS DOUBLE)) AS dest_tsun FROM f1),
merged AS (SELECT f1.* REPLACE (coalesce(f1.tavg, CAST(m2.tavg AS FLOAT)) AS tavg, coalesce(f1.tmin, CAST(m2.tmin AS FLOAT)) AS tmin, coalesce(f1.tmax, CAST(m2.tmax AS FLOAT)) AS tmax, coalesce(f1.prcp, CAST(m2.prcp AS FLOAT)) AS prcp, coalesce(f1.snow, CAST(m2.snow AS FLOAT)) AS snow, coalesce(f1.wdir, CAST(m2.wdir AS FLOAT)) AS wdir, coalesce(f1.wspd, CAST(m2.wspd AS FLOAT)) AS wspd, coalesce(f1.wpgt, CAST(m2.wpgt AS FLOAT)) AS wpgt, coalesce(f1.pres, CAST(m2.pres AS FLOAT)) AS pres, coalesce(f1.tsun, CAST(m2.tsun AS FLOAT)) AS tsun, coalesce(f1.dest_tavg, CAST(m2.dest_tavg AS FLOAT)) AS dest_tavg, coalesce(f1.dest_tmin, CAST(m2.dest_tmin AS FLOAT)) AS dest_tmin, coalesce(f1.dest_tmax, CAST(m2.dest_tmax AS FLOAT)) AS dest_tmax, coalesce(f1.dest_prcp, CAST(m2.dest_prcp AS FLOAT)) AS dest_prcp, coalesce(f1.dest_snow, CAST(m2.dest_snow AS FLOAT)) AS dest_snow, coalesce(f1.dest_wdir, CAST(m2.dest_wdir AS FLOAT)) AS dest_wdir, coalesce(f1.dest_wspd, CAST(m2.dest_wspd AS FLOAT)) AS dest_wspd, coalesce(f1.dest_wpgt, CAST(m2.dest_wpgt AS FLOAT)) AS dest_wpgt, coalesce(f1.dest_pres, CAST(m2.dest_pres AS FLOAT)) AS dest_pres, coalesce(f1.dest_tsun, CAST(m2.dest_tsun AS FLOAT)) AS dest_tsun) FROM f1, m2)
SELECT feature, train_median FROM (
    SELECT 'DepHour' AS feature, (SELECT median(CAST(DepHour AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'tavg' AS feature, (SELECT median(CAST(tavg AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'tmin' AS feature, (SELECT median(CAST(tmin AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'tmax' AS feature, (SELECT median(CAST(tmax AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'prcp' AS feature, (SELECT median(CAST(prcp AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'snow' AS feature, (SELECT median(CAST(snow AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'wdir' AS feature, (SELECT median(CAST(wdir AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'wspd' AS feature, (SELECT median(CAST(wspd AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'wpgt' AS feature, (SELECT median(CAST(wpgt AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'pres' AS feature, (SELECT median(CAST(pres AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'tsun' AS feature, (SELECT median(CAST(tsun AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_tavg' AS feature, (SELECT median(CAST(dest_tavg AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_tmin' AS feature, (SELECT median(CAST(dest_tmin AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_tmax' AS feature, (SELECT median(CAST(dest_tmax AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_prcp' AS feature, (SELECT median(CAST(dest_prcp AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_snow' AS feature, (SELECT median(CAST(dest_snow AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_wdir' AS feature, (SELECT median(CAST(dest_wdir AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_wspd' AS feature, (SELECT median(CAST(dest_wspd AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_wpgt' AS feature, (SELECT median(CAST(dest_wpgt AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_pres' AS feature, (SELECT median(CAST(dest_pres AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
UNION ALL
    SELECT 'dest_tsun' AS feature, (SELECT median(CAST(dest_tsun AS DOUBLE)) FROM merged WHERE FlightDate < DATE '2020-11-01') AS train_median
) WHERE train_median IS NOT NULL
