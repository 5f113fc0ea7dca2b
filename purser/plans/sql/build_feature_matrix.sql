-- The feature vector of every passenger who can be encoded.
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
derived AS (
    SELECT *,
           if(salutation IN ('Col', 'Major', 'Capt'), 1, 0) AS mil,
           if(salutation = 'Dr', 1, 0) AS doc,
           if(salutation = 'Rev', 1, 0) AS rev,
           if(salutation IN ('Sir', 'Countess', 'Count', 'Duke', 'Duchess', 'Jonkheer', 'Don',
                             'Dona', 'Lord', 'Lady', 'Earl', 'Baron'), 1, 0) AS nob,
           if(salutation = 'Mr', 1, 0) AS mr,
           if(salutation IN ('Mrs', 'Mme'), 1, 0) AS mrs,
           if(salutation IN ('Miss', 'Ms', 'Mlle'), 1, 0) AS miss,
           if(salutation = 'Master', 1, 0) AS mstr,
           sibsp::BIGINT + parch + 1 AS total_fam_size,
           if(total_fam_size = 1, 1, 0) AS singleton,
           if(total_fam_size BETWEEN 2 AND 4, 1, 0) AS small_fam,
           if(total_fam_size >= 5, 1, 0) AS large_fam,
           if(age <= 18, 1, 0) AS child,
           if(age > 15 AND parch > 0 AND miss = 0 AND sex = 'female', 1, 0) AS mother
    FROM titled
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
    FROM derived LEFT JOIN age_fills USING (dataset, salutation)
),
sexes AS (
    SELECT coalesce(list(sex ORDER BY n DESC, sex), []) AS sexes
    FROM (SELECT sex, count(*) AS n FROM passengers_labelled WHERE sex IS NOT NULL GROUP BY ALL)
),
ports AS (
    SELECT coalesce(list(port ORDER BY n DESC, port), []) AS ports
    FROM (
        SELECT coalesce(embarked, 'C') AS port, count(*) AS n FROM passengers_labelled GROUP BY ALL
    )
)
SELECT dataset, passenger_id, survived,
       [pclass::DOUBLE]
       || list_transform(sexes[:-2], lambda known: (known = sex)::DOUBLE)
       || [mil, doc, rev, nob, mr, mrs, miss, mstr, total_fam_size, singleton, small_fam,
           large_fam, child, mother, sibsp, parch]::DOUBLE[]
       || list_transform(ports[:-2], lambda known: (known = embarked)::DOUBLE)
       || [age, fare, len(list_filter([10, 20, 30, 40, 60, 120], lambda edge: edge <= fare))]
           AS features
FROM (SELECT *, (FROM sexes) AS sexes, (FROM ports) AS ports FROM filled)
WHERE pclass IS NOT NULL AND total_fam_size IS NOT NULL AND age IS NOT NULL AND fare >= 0
  AND list_contains(sexes, sex) AND list_contains(ports, embarked)
