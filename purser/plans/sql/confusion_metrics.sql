-- Each model's confusion counts and rates at the cut-off 0.5.
SELECT scorer,
       count(*) FILTER (score > 0.5 AND survived = 1) AS true_pos,
       count(*) FILTER (score > 0.5 AND survived = 0) AS false_pos,
       count(*) FILTER (score <= 0.5 AND survived = 0) AS true_neg,
       count(*) FILTER (score <= 0.5 AND survived = 1) AS false_neg,
       (true_pos + true_neg) / count(*) AS accuracy,
       true_pos / nullif(true_pos + false_pos, 0) AS "precision",
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM candidate_scores
WHERE isfinite(score) AND survived IN (0, 1)
GROUP BY scorer
