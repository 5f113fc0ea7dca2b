-- Mean score against the share of label 1, in ten score bands per model.
SELECT scorer,
       len(list_filter(range(1, 10), lambda tenths: tenths / 10 <= score))::INT AS band,
       count(*) AS n_rows, avg(score) AS mean_score, avg(survived) AS positive_rate
FROM candidate_scores
WHERE score BETWEEN 0 AND 1 AND survived IN (0, 1)
GROUP BY ALL
