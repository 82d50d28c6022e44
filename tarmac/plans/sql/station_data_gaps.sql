-- uses: nearest_pairs
, days AS (
    SELECT station, count(DISTINCT CAST(time AS DATE)) AS d FROM weather_observations
    WHERE time >= TIMESTAMP '2020-01-01 00:00:00' AND time < TIMESTAMP '2021-01-01 00:00:00' GROUP BY station
)
SELECT n.code, n.station, CAST(coalesce(d.d, 0) AS BIGINT) AS days_with_data, CAST(366 - coalesce(d.d, 0) AS BIGINT) AS days_missing
FROM nearest n LEFT JOIN days d ON n.station = d.station
