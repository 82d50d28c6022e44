-- uses: scored_test
, kept AS (
    SELECT * FROM curve WHERE next_p IS NULL OR p <> next_p OR q <> next_q
)
SELECT model, CAST(0 AS INTEGER) AS point,
    CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN 0.0 END AS fpr,
    CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN 0.0 END AS tpr,
    CAST(NULL AS DOUBLE) AS threshold
FROM curve GROUP BY model
UNION ALL
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY s DESC) AS INTEGER),
    CASE WHEN tot_neg > 0 THEN fp / tot_neg END, CASE WHEN tot_pos > 0 THEN tp / tot_pos END, s
FROM kept
