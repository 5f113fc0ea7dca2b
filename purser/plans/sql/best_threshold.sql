-- Each model's highest threshold with the best F1.
WITH counts AS (
    SELECT scorer, score, count(*) FILTER (survived = 1) AS positives, count(*) AS cases
    FROM candidate_scores
    WHERE isfinite(score) AND survived IN (0, 1)
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(positives) OVER from_top AS true_pos, sum(cases) OVER from_top AS predicted,
           sum(positives) OVER (PARTITION BY scorer) AS all_positives
    FROM counts
    WINDOW from_top AS (PARTITION BY scorer ORDER BY score DESC)
)
SELECT scorer, score AS threshold, true_pos / predicted AS "precision",
       true_pos / all_positives AS recall, 2 * true_pos / (predicted + all_positives) AS f1
FROM curve
WHERE all_positives > 0
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, score DESC) = 1
