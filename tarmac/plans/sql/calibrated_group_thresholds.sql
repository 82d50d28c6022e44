-- uses: scored_test
, grouped AS (
    SELECT model, split, label, score, 'Origin=' || Origin AS grp FROM scored WHERE Origin IS NOT NULL
    UNION ALL
    SELECT model, split, label, score, 'Airline=' || IATA_Code_Operating_Airline FROM scored WHERE IATA_Code_Operating_Airline IS NOT NULL
    UNION ALL
    SELECT model, split, label, score, NULL FROM scored
),
train_scores AS (SELECT model, grp, score AS s, sum(label) AS p, count(*) AS n FROM grouped WHERE split = 'train' GROUP BY 1, 2, 3),
cuts AS (
    SELECT model, grp, s, sum(n) OVER whole AS n_train, sum(p) OVER whole AS late,
        2 * sum(p) OVER higher / (sum(n) OVER higher + sum(p) OVER whole) AS f1
    FROM train_scores
    WINDOW whole AS (PARTITION BY model, grp),
        higher AS (PARTITION BY model, grp ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
best AS (
    SELECT model, grp, n_train, s FROM cuts WHERE late > 0
    QUALIFY row_number() OVER (PARTITION BY model, grp ORDER BY f1 DESC, s) = 1
),
sizes AS (
    SELECT model, grp, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
    FROM grouped WHERE grp IS NOT NULL GROUP BY 1, 2
),
chosen AS (
    SELECT z.*, a.s AS overall, coalesce(CASE WHEN z.n_train >= 200 THEN b.s END, a.s) AS threshold
    FROM sizes z LEFT JOIN best a ON a.model = z.model AND a.grp IS NULL LEFT JOIN best b ON b.model = z.model AND b.grp = z.grp
)
SELECT c.model, c.grp AS "group", c.n_train, c.n_test, c.threshold,
    CASE WHEN c.threshold IS NOT NULL AND c.n_test > 0 THEN coalesce(2 * count(*) FILTER (WHERE score >= threshold AND label = 1)
        / nullif(count(*) FILTER (WHERE score >= threshold) + count(*) FILTER (WHERE label = 1), 0), 0) END AS f1,
    CASE WHEN c.threshold IS NOT NULL AND c.n_test > 0 THEN coalesce(2 * count(*) FILTER (WHERE score >= overall AND label = 1)
        / nullif(count(*) FILTER (WHERE score >= overall) + count(*) FILTER (WHERE label = 1), 0), 0) END AS f1_global
FROM chosen c LEFT JOIN grouped g ON g.model = c.model AND g.grp = c.grp AND g.split = 'test'
GROUP BY 1, 2, 3, 4, 5, overall
