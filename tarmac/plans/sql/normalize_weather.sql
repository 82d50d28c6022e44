-- uses: nearest_pairs
SELECT * FROM daily
