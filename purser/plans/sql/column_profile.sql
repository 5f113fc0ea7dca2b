-- Missing and distinct values of every column, with the range of the numeric ones.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
cells AS (
    SELECT dataset,
           unnest(['passenger_id', 'survived', 'pclass', 'sibsp', 'parch', 'age', 'fare',
                   'name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name,
           unnest([passenger_id, survived, pclass, sibsp, parch,
                   if(isnan(age), NULL, age), if(isnan(fare), NULL, fare)]::DOUBLE[]) AS number,
           unnest([passenger_id::VARCHAR, NULL, NULL, NULL, NULL, NULL, NULL,
                   name, sex, ticket, cabin, embarked]) AS text
    FROM passengers
)
SELECT dataset, column_name, count(*) AS n_rows,
       count(*) FILTER (number IS NULL AND text IS NULL) AS n_missing,
       greatest(count(DISTINCT number), count(DISTINCT text)) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value
FROM cells
WHERE dataset = 'labelled' OR column_name <> 'survived'
GROUP BY dataset, column_name
