-- uses: scored_test
SELECT model, s AS threshold, false AS is_end, tp / (tp + fp) AS precision,
    CASE WHEN tot_pos > 0 THEN tp / tot_pos ELSE 1.0 END AS recall
FROM curve
UNION ALL
SELECT DISTINCT model, 1.0, true, 1.0, 0.0 FROM curve
