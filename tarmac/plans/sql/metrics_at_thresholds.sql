-- uses: scored_test
, best AS (
    SELECT model, s AS threshold FROM (
        SELECT *, row_number() OVER (PARTITION BY model
            ORDER BY CASE WHEN tp + fp + tot_pos > 0 THEN 2 * tp / (tp + fp + tot_pos) ELSE 0 END DESC, s ASC) AS rk
        FROM curve) WHERE rk = 1
),
cuts AS (
    SELECT model, 'fixed_0.35' AS cut, 0.35 AS threshold FROM best
    UNION ALL SELECT model, 'fixed_0.5', 0.5 FROM best
    UNION ALL SELECT model, 'best_f1', threshold FROM best
),
c AS (
    SELECT k.model, k.cut, k.threshold,
        count(*) FILTER (WHERE t.label = 0 AND t.score < k.threshold) AS tn,
        count(*) FILTER (WHERE t.label = 0 AND t.score >= k.threshold) AS fp,
        count(*) FILTER (WHERE t.label = 1 AND t.score < k.threshold) AS fn,
        count(*) FILTER (WHERE t.label = 1 AND t.score >= k.threshold) AS tp
    FROM cuts k JOIN test t ON t.model = k.model GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT model, cut, CAST(threshold AS DOUBLE) AS threshold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
    CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
