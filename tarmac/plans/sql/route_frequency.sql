-- uses: cleaned_flights
SELECT coalesce(Origin, 'NA') || '_' || coalesce(Dest, 'NA') AS route, Origin, Dest, CAST(count(*) AS BIGINT) AS route_freq
FROM clean_text GROUP BY Origin, Dest
