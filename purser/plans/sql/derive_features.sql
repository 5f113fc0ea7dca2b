-- The 16 derived features of every passenger.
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
)
SELECT dataset, passenger_id, regexp_extract(name, '([\w '']+),', 1) AS surname, salutation,
       mil, doc, rev, nob, mr, mrs, miss, mstr,
       total_fam_size, singleton, small_fam, large_fam, child, mother
FROM derived
