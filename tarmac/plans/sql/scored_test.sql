-- Logged test predictions, one row per score_id, with a label and a real score.
WITH scored AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY score_id) AS rn FROM delay_scores)
    WHERE rn = 1 AND label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
test AS (SELECT * FROM scored WHERE split = 'test'),
per_score AS (
    SELECT model, score AS s, sum(label) AS p, sum(1 - label) AS q FROM test GROUP BY 1, 2
),
curve AS (
    SELECT model, s, p, q,
        sum(p) OVER (PARTITION BY model ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(q) OVER (PARTITION BY model ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
        lead(p) OVER (PARTITION BY model ORDER BY s DESC) AS next_p,
        lead(q) OVER (PARTITION BY model ORDER BY s DESC) AS next_q,
        sum(p) OVER (PARTITION BY model) AS tot_pos,
        sum(q) OVER (PARTITION BY model) AS tot_neg
    FROM per_score
)
