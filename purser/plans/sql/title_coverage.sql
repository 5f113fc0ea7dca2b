-- Every salutation with its flag and its row counts.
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
SELECT salutation,
       CASE WHEN salutation IN ('Col', 'Major', 'Capt') THEN 'mil'
            WHEN salutation = 'Dr' THEN 'doc'
            WHEN salutation = 'Rev' THEN 'rev'
            WHEN salutation IN ('Sir', 'Countess', 'Count', 'Duke', 'Duchess', 'Jonkheer', 'Don',
                                'Dona', 'Lord', 'Lady', 'Earl', 'Baron') THEN 'nob'
            WHEN salutation = 'Mr' THEN 'mr'
            WHEN salutation IN ('Mrs', 'Mme') THEN 'mrs'
            WHEN salutation IN ('Miss', 'Ms', 'Mlle') THEN 'miss'
            WHEN salutation = 'Master' THEN 'mstr'
       END AS flag,
       count(*) FILTER (dataset = 'labelled') AS n_labelled,
       count(*) FILTER (dataset = 'unlabelled') AS n_unlabelled
FROM titled
GROUP BY salutation
