-- uses: scored_test
, monthly AS (
    SELECT model, CAST(date_trunc('month', FlightDate) AS DATE) AS month, label, score FROM test
),
ranked AS (
    -- Average rank among equal scores, so that ties count half.
    SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, month, score) - 1) / 2.0 AS r
    FROM monthly WINDOW w AS (PARTITION BY model, month ORDER BY score)
)
SELECT model, month, count(*) AS n, avg(score) AS mean_score, avg(label) AS late_rate,
    CASE WHEN sum(label) > 0 AND sum(1 - label) > 0
         THEN (sum(r * label) - sum(label) * (sum(label) + 1) / 2.0) / (sum(label) * sum(1 - label)) END AS auc
FROM ranked GROUP BY 1, 2
