-- uses: nearest_pairs
SELECT * FROM feed
