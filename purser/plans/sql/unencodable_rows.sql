-- Every value that would stop encoding or fitting after the fixed fills.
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
),
labelled AS (
    SELECT * FROM filled WHERE dataset = 'labelled'
),
problems AS (
    SELECT dataset, passenger_id,
           if(pclass IS NULL, 'missing', NULL) AS pclass,
           if(sibsp IS NULL, 'missing', NULL) AS sibsp,
           if(parch IS NULL, 'missing', NULL) AS parch,
           if(age IS NULL, 'missing', NULL) AS age,
           CASE WHEN fare IS NULL THEN 'missing' WHEN fare < 0 THEN 'negative' END AS fare,
           CASE WHEN sex IS NULL THEN 'missing'
                WHEN sex NOT IN (SELECT sex FROM labelled WHERE sex IS NOT NULL) THEN 'unseen'
           END AS sex,
           if(embarked NOT IN (SELECT embarked FROM labelled), 'unseen', NULL) AS embarked,
           if(dataset = 'unlabelled' OR survived IN (0, 1), NULL, 'label') AS survived
    FROM filled
)
SELECT DISTINCT dataset, passenger_id, column_name, problem
FROM problems
UNPIVOT (problem FOR column_name IN (pclass, sibsp, parch, age, fare, sex, embarked, survived))
