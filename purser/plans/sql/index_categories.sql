-- The sexes and ports, numbered by falling frequency.
WITH categories AS (
    SELECT 'sex' AS column_name, sex AS category FROM passengers_labelled WHERE sex IS NOT NULL
    UNION ALL
    SELECT 'embarked', coalesce(embarked, 'C') FROM passengers_labelled
)
SELECT column_name, category, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
           AS category_index
FROM categories
GROUP BY column_name, category
