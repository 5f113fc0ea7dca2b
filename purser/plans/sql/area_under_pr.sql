-- Each model's area under the precision-recall curve.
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
),
trapezoids AS (
    SELECT *, true_pos / predicted AS height,
           lag(true_pos / predicted) OVER (PARTITION BY scorer ORDER BY score DESC) AS previous,
           positives / nullif(all_positives, 0) AS width
    FROM curve
)
SELECT scorer, sum(cases)::BIGINT AS n_rows, sum(positives)::BIGINT AS n_positive,
       sum(width * (height + coalesce(previous, height)) / 2) AS area
FROM trapezoids
GROUP BY scorer
