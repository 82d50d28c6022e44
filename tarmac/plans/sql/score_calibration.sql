-- uses: scored_test
SELECT model, CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: score >= x)) AS INTEGER) AS band,
    count(*) AS n, avg(score) AS mean_score, avg(label) AS late_rate
FROM test GROUP BY 1, 2
