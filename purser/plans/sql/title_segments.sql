-- Every passenger who has a name, with the segment of their salutation.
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
SELECT dataset,
       if(salutation IN ('Mr', 'Miss', 'Master', 'Mrs', if(dataset = 'labelled', 'Dr', 'Ms')),
          salutation, 'other') AS segment,
       passenger_id, salutation
FROM titled
WHERE salutation IS NOT NULL
