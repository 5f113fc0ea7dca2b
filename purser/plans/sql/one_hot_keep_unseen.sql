-- One slot per labelled sex and port; anything else is all zeros.
WITH sexes AS (
    SELECT coalesce(list(sex ORDER BY n DESC, sex), []) AS sexes
    FROM (SELECT sex, count(*) AS n FROM passengers_labelled WHERE sex IS NOT NULL GROUP BY ALL)
),
ports AS (
    SELECT coalesce(list(port ORDER BY n DESC, port), []) AS ports
    FROM (
        SELECT coalesce(embarked, 'C') AS port, count(*) AS n FROM passengers_labelled GROUP BY ALL
    )
)
SELECT passenger_id,
       list_transform(sexes, lambda known: if(known = sex, 1, 0)::DOUBLE) AS sex_vec,
       list_transform(ports, lambda known: if(known = coalesce(embarked, 'C'), 1, 0)::DOUBLE)
           AS embarked_vec
FROM (SELECT *, (FROM sexes) AS sexes, (FROM ports) AS ports FROM passengers_unlabelled)
