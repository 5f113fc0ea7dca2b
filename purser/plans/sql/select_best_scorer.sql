-- Each model's mean area under the precision-recall curve over the folds with both labels.
WITH folded AS (
    SELECT *, ('0x' || md5('fold:12345:' || passenger_id)[:8])::BIGINT % 10 AS fold
    FROM candidate_scores
),
counts AS (
    SELECT scorer, fold, score, count(*) FILTER (survived = 1) AS positives, count(*) AS cases
    FROM folded
    WHERE isfinite(score) AND survived IN (0, 1)
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(positives) OVER from_top AS true_pos, sum(cases) OVER from_top AS predicted,
           sum(positives) OVER (PARTITION BY scorer, fold) AS all_positives
    FROM counts
    WINDOW from_top AS (PARTITION BY scorer, fold ORDER BY score DESC)
),
trapezoids AS (
    SELECT *, true_pos / predicted AS height,
           lag(true_pos / predicted) OVER (PARTITION BY scorer, fold ORDER BY score DESC)
               AS previous,
           positives / nullif(all_positives, 0) AS width
    FROM curve
),
areas AS (
    SELECT scorer, if(sum(positives) < sum(cases),
                      sum(width * (height + coalesce(previous, height)) / 2), NULL) AS area
    FROM trapezoids
    GROUP BY scorer, fold
),
means AS (
    SELECT scorer, count(area)::INT AS n_folds, avg(area) AS mean_area FROM areas GROUP BY scorer
)
SELECT *, mean_area IS NOT NULL
          AND row_number() OVER (ORDER BY round(mean_area, 9) DESC NULLS LAST, scorer) = 1
          AS is_best
FROM means
