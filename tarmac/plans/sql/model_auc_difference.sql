-- uses: scored_test
, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, flight_ref ORDER BY scored_at DESC, score_id DESC) AS place FROM test)
    WHERE place = 1
),
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, a.flight_ref, a.label, a.score AS score_a, b.score AS score_b
    FROM latest a JOIN latest b ON a.flight_ref = b.flight_ref AND a.label = b.label AND a.model < b.model
),
placed AS (
    -- Every late flight against every on-time one; a tie counts half.
    SELECT x.model_a, x.model_b, x.flight_ref, x.label,
        avg(CASE WHEN x.score_a = y.score_a THEN 0.5 WHEN (x.score_a > y.score_a) = (x.label = 1) THEN 1 ELSE 0 END) AS place_a,
        avg(CASE WHEN x.score_b = y.score_b THEN 0.5 WHEN (x.score_b > y.score_b) = (x.label = 1) THEN 1 ELSE 0 END) AS place_b
    FROM pairs x LEFT JOIN pairs y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.label <> y.label
    GROUP BY 1, 2, 3, 4
),
summary AS (
    SELECT p.model_a, p.model_b, count(*) AS n, count(*) FILTER (p.label = 1) AS n_pos,
        avg(place_a) FILTER (p.label = 1 AND other) AS auc_a, avg(place_b) FILTER (p.label = 1 AND other) AS auc_b,
        sqrt(var_samp(place_a - place_b) FILTER (p.label = 1) / count(*) FILTER (p.label = 1)
            + var_samp(place_a - place_b) FILTER (p.label = 0) / count(*) FILTER (p.label = 0)) AS std_error
    FROM placed p JOIN (SELECT model_a, model_b, min(label) < max(label) AS other FROM pairs GROUP BY 1, 2) c
        ON p.model_a = c.model_a AND p.model_b = c.model_b
    GROUP BY 1, 2
)
SELECT model_a, model_b, n, n_pos, auc_a, auc_b, auc_a - auc_b AS difference, std_error,
    (auc_a - auc_b) / nullif(std_error, 0) AS z
FROM summary
