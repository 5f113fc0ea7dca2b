-- Each category's share of either dataset, and each feature's total variation distance.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
categories AS (
    SELECT dataset,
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
    FROM passengers
),
shares AS (
    SELECT feature, category,
           count(*) FILTER (dataset = 'labelled')
               / (SELECT greatest(count(*), 1) FROM passengers_labelled) AS labelled_share,
           count(*) FILTER (dataset = 'unlabelled')
               / (SELECT greatest(count(*), 1) FROM passengers_unlabelled) AS unlabelled_share
    FROM categories
    GROUP BY feature, category
)
SELECT *, sum(abs(labelled_share - unlabelled_share)) OVER (PARTITION BY feature) / 2 AS distance
FROM shares
