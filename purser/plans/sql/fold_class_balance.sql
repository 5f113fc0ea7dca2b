-- The label counts of each training fold and, as fold -1, of the holdout.
WITH assigned AS (
    SELECT passenger_id, survived,
           if(('0x' || md5('split:12345:' || passenger_id)[:8])::BIGINT % 100 < 80,
              ('0x' || md5('fold:12345:' || passenger_id)[:8])::BIGINT % 10, -1) AS fold
    FROM passengers_labelled
)
SELECT fold::INT AS fold,
       count(*) FILTER (survived = 1) AS n_positive,
       count(*) FILTER (survived = 0) AS n_negative,
       count(passenger_id) - n_positive - n_negative AS n_unusable,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_rate,
       n_positive > 0 AND n_negative > 0 AS has_both
FROM range(-1, 10) AS folds (fold)
LEFT JOIN assigned USING (fold)
GROUP BY fold
