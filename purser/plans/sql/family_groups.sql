-- The passengers who share a ticket and a surname, against the family size they declared.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
members AS (
    SELECT DISTINCT *, regexp_extract(name, '([\w '']+),', 1) AS surname FROM passengers
)
SELECT ticket, surname,
       count(*) AS n_members,
       count(*) FILTER (survived IN (0, 1)) AS n_labelled,
       count(*) FILTER (survived = 1) AS n_survived,
       max(sibsp::BIGINT + parch + 1) AS declared_size,
       coalesce(n_members = declared_size, false) AS is_complete
FROM members
WHERE ticket IS NOT NULL AND surname <> ''
GROUP BY ticket, surname
