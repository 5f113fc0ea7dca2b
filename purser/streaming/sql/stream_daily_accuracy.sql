-- Each model's errors and accuracy on each UTC day.
SELECT scorer, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
       count(*) AS n_rows,
       count(*) FILTER (survived = 1) AS n_positive,
       count(*) FILTER (score > 0.5 AND survived = 0) AS false_pos,
       count(*) FILTER (score <= 0.5 AND survived = 1) AS false_neg,
       avg(((score > 0.5) = (survived = 1))::INT) AS accuracy
FROM candidate_scores
WHERE isfinite(score) AND survived IN (0, 1)
GROUP BY ALL
