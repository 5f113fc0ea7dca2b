-- One row per missing port and per missing fare.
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
SELECT dataset, passenger_id, 'embarked' AS column_name, salutation
FROM titled WHERE embarked IS NULL
UNION ALL
SELECT dataset, passenger_id, 'fare', salutation
FROM titled WHERE fare IS NULL
