-- uses: cleaned_flights, nearest_pairs
SELECT c.Origin, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE o.Origin IS NULL) AS BIGINT) AS no_origin_weather,
    CAST(count(*) FILTER (WHERE d.Origin IS NULL) AS BIGINT) AS no_dest_weather
FROM clean_text c
LEFT JOIN daily o ON c.FlightDate = o.date AND c.Origin = o.Origin
LEFT JOIN daily d ON c.FlightDate = d.date AND c.Dest = d.Origin
GROUP BY c.Origin
