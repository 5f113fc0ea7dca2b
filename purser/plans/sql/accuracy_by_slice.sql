-- Each model's errors by the sex and travel class of the passengers it scored.
SELECT scorer, p.passenger_id IS NOT NULL AS is_matched, sex, pclass,
       count(*) AS n_rows,
       count(*) FILTER (score > 0.5 AND survived = 0) AS false_pos,
       count(*) FILTER (score <= 0.5 AND survived = 1) AS false_neg,
       avg(((score > 0.5) = (survived = 1))::INT) AS accuracy
FROM candidate_scores AS s
LEFT JOIN (SELECT DISTINCT passenger_id, sex, pclass FROM passengers_labelled) AS p
    ON s.passenger_id = p.passenger_id
WHERE isfinite(score) AND survived IN (0, 1)
GROUP BY ALL
