-- uses: cleaned_flights
SELECT 'Origin' AS "column", Origin AS value, CAST(row_number() OVER (ORDER BY Origin) - 1 AS INTEGER) AS code, n
FROM (SELECT Origin, CAST(count(*) AS BIGINT) AS n FROM clean_text WHERE Origin IS NOT NULL GROUP BY Origin)
UNION ALL
SELECT 'Dest', Dest, CAST(row_number() OVER (ORDER BY Dest) - 1 AS INTEGER), n
FROM (SELECT Dest, CAST(count(*) AS BIGINT) AS n FROM clean_text WHERE Dest IS NOT NULL GROUP BY Dest)
