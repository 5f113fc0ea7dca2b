-- Each update once, with its derived features and fixed fills.
WITH updates AS (
    SELECT DISTINCT * REPLACE (
               if(isnan(age), NULL, age) AS age, if(NOT isnan(fare), fare, 10.5) AS fare
           ),
           regexp_extract(name, '(\w+)[.]', 1) AS salutation
    FROM passenger_updates
)
SELECT update_id, passenger_id, salutation,
       sibsp::BIGINT + parch + 1 AS total_fam_size,
       if(updates.age <= 18, 1, 0) AS child,
       coalesce(updates.age,
                CASE salutation WHEN 'Mr' THEN 28.5 WHEN 'Miss' THEN 22 WHEN 'Master' THEN 7
                                WHEN 'Mrs' THEN 36 WHEN 'Ms' THEN 36 END) AS age,
       fare,
       coalesce(embarked, 'C') AS embarked,
       CASE WHEN fare >= 0 THEN
           len(list_filter([10, 20, 30, 40, 60, 120], lambda edge: edge <= fare))::INT
       END AS fare_bucket
FROM updates
