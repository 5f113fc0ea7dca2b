-- Ages and fares filled with the labelled medians of the salutation, or else of all.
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
labelled AS (
    SELECT * FROM titled WHERE dataset = 'labelled'
),
medians AS (
    SELECT salutation, quantile_disc(age, 0.5) AS age, quantile_disc(fare, 0.5) AS fare
    FROM labelled
    GROUP BY salutation
)
SELECT dataset, passenger_id, p.salutation,
       coalesce(p.age, m.age, (SELECT quantile_disc(age, 0.5) FROM labelled)) AS age,
       coalesce(p.fare, m.fare, (SELECT quantile_disc(fare, 0.5) FROM labelled)) AS fare,
       p.age IS NULL AS age_missing,
       p.fare IS NULL AS fare_missing
FROM titled AS p
LEFT JOIN medians AS m ON p.salutation IS NOT DISTINCT FROM m.salutation
