-- uses: scored_test
SELECT model, CAST(max(tot_pos) AS BIGINT) AS n_pos, CAST(max(tot_neg) AS BIGINT) AS n_neg,
    CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
         THEN sum(q * (tp - p / 2.0)) / (max(tot_pos) * max(tot_neg)) END AS auc
FROM curve GROUP BY model
