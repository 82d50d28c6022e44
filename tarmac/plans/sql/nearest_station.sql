-- uses: nearest_pairs
SELECT code, station, distance_km FROM nearest
