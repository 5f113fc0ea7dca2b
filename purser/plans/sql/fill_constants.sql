-- Ages, fares and ports after the fixed fills.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
titled AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
           regexp_extract(name, '(\w+)[.]', 1) AS salutation
    FROM passengers
),
age_fills (dataset, salutation, fill) AS (
    VALUES ('labelled', 'Mr', 30), ('labelled', 'Miss', 21), ('labelled', 'Master', 3),
           ('labelled', 'Mrs', 35), ('labelled', 'Dr', 44),
           ('unlabelled', 'Mr', 28.5), ('unlabelled', 'Miss', 22), ('unlabelled', 'Master', 7),
           ('unlabelled', 'Mrs', 36), ('unlabelled', 'Ms', 36)
),
filled AS (
    SELECT * REPLACE (
        coalesce(age, fill) AS age,
        coalesce(fare, if(dataset = 'unlabelled', 10.5, NULL)) AS fare,
        coalesce(embarked, 'C') AS embarked
    )
    FROM titled LEFT JOIN age_fills USING (dataset, salutation)
)
SELECT dataset, passenger_id, salutation, age, fare, embarked FROM filled
