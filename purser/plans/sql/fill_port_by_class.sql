-- Ports filled with the commonest labelled port of the travel class.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
commonest AS (
    SELECT pclass, embarked
    FROM passengers_labelled
    WHERE embarked IS NOT NULL
    GROUP BY pclass, embarked
    QUALIFY row_number() OVER (PARTITION BY pclass ORDER BY count(*) DESC, embarked) = 1
)
SELECT dataset, passenger_id, p.pclass, coalesce(p.embarked, c.embarked, 'C') AS embarked,
       p.embarked IS NULL AS was_missing
FROM passengers AS p
LEFT JOIN commonest AS c ON p.pclass IS NOT DISTINCT FROM c.pclass
