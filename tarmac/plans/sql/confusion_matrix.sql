-- uses: scored_test
SELECT model,
    CAST(count(*) FILTER (WHERE label = 0 AND score < 0.5) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label = 1 AND score < 0.5) AS BIGINT) AS fn,
    CAST(count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS BIGINT) AS tp
FROM test GROUP BY model
