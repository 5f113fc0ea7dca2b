-- The share of label 1 in every category of every banded feature.
WITH categories AS (
    SELECT survived,
           unnest(['pclass', 'sex', 'embarked', 'family', 'child', 'fare_bucket']) AS feature,
           unnest([
               pclass::VARCHAR,
               sex,
               embarked,
               CASE WHEN sibsp::BIGINT + parch >= 4 THEN 'large'
                    WHEN sibsp::BIGINT + parch >= 1 THEN 'small'
                    WHEN sibsp::BIGINT + parch = 0 THEN 'singleton' END,
               if(age <= 18, '1', '0'),
               CASE WHEN fare >= 0 AND NOT isnan(fare) THEN
                   len(list_filter([10, 20, 30, 40, 60, 120], lambda edge: edge <= fare))::VARCHAR
               END
           ]) AS category
    FROM passengers_labelled
)
SELECT feature, category, count(*) AS n_rows, count(*) FILTER (survived = 1) AS n_positive,
       n_positive / n_rows AS rate
FROM categories
WHERE survived IN (0, 1)
GROUP BY feature, category
