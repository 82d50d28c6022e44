-- uses: scored_test
, c AS (
    SELECT model,
        count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
        count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
    FROM test GROUP BY model
), r AS (
    SELECT model, tn + fp + fn + tp AS n, tn, fp, fn, tp,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
    FROM c
)
SELECT model, CAST(n AS BIGINT) AS n, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
