-- uses: scored_test
, cand AS (SELECT * FROM curve WHERE tot_pos > 0 AND tp / tot_pos >= 0.6),
hi AS (
    SELECT model, s, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, tp / tot_pos AS recall
    FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY s DESC) AS rk FROM cand) WHERE rk = 1
)
SELECT h.model, h.s AS threshold, h.precision, h.recall,
    CASE WHEN h.precision + h.recall > 0 THEN 2 * h.precision * h.recall / (h.precision + h.recall) ELSE 0 END AS f1,
    (SELECT min(s) FROM cand c WHERE c.model = h.model) AS lowest_threshold
FROM hi h
