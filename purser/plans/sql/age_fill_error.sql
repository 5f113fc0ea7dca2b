-- The mean error, on holdout ages, of three ways to guess an age from the training rows.
WITH aged AS (
    SELECT age, regexp_extract(name, '(\w+)[.]', 1) AS salutation,
           ('0x' || md5('split:12345:' || passenger_id)[:8])::BIGINT % 100 < 80 AS is_train
    FROM passengers_labelled
    WHERE isfinite(age)
),
medians AS (
    SELECT salutation, quantile_disc(age, 0.5) AS by_title FROM aged WHERE is_train GROUP BY ALL
),
guessed AS (
    SELECT age, by_title,
           (SELECT quantile_disc(age, 0.5) FROM aged WHERE is_train) AS overall,
           CASE aged.salutation WHEN 'Mr' THEN 30 WHEN 'Miss' THEN 21 WHEN 'Master' THEN 3
                                WHEN 'Mrs' THEN 35 WHEN 'Dr' THEN 44 END AS fixed
    FROM aged
    LEFT JOIN medians ON aged.salutation IS NOT DISTINCT FROM medians.salutation
    WHERE NOT is_train
)
SELECT unnest(['overall_median', 'title_median', 'constant']) AS method,
       count(*) AS n_rows,
       unnest([
           avg(abs(overall - age)),
           avg(abs(coalesce(by_title, overall) - age)),
           avg(abs(coalesce(fixed, overall) - age)) FILTER (overall IS NOT NULL)
       ]) AS mean_abs_error
FROM guessed
