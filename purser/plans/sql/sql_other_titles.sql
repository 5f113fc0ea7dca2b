-- The passengers whose salutation has no age fill.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
titled AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
           regexp_extract(name, '(\w+)[.]', 1) AS salutation
    FROM passengers
)
SELECT dataset, passenger_id, salutation, age, coalesce(embarked, 'C') AS embarked
FROM titled
WHERE salutation NOT IN ('Mr', 'Miss', 'Master', 'Mrs', if(dataset = 'labelled', 'Dr', 'Ms'))
