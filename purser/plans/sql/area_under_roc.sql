-- Each model's area under the ROC curve, from the mean ranks of its rows with label 1.
WITH ranked AS (
    SELECT scorer, survived,
           rank() OVER (PARTITION BY scorer ORDER BY score)
               + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mean_rank
    FROM candidate_scores
    WHERE isfinite(score) AND survived IN (0, 1)
)
SELECT scorer,
       count(*) FILTER (survived = 1) AS n_positive,
       count(*) FILTER (survived = 0) AS n_negative,
       (sum(mean_rank * survived) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS area
FROM ranked
GROUP BY scorer
