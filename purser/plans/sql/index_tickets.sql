-- Every passenger's ticket, numbered by falling labelled frequency.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
numbers AS (
    SELECT ticket, row_number() OVER (ORDER BY count(*) DESC, ticket) - 1 AS number
    FROM passengers_labelled
    WHERE ticket IS NOT NULL
    GROUP BY ticket
)
SELECT dataset, passenger_id, ticket,
       coalesce(number, (SELECT count(*) FROM numbers)) AS ticket_index,
       number IS NOT NULL AS is_known
FROM passengers LEFT JOIN numbers USING (ticket)
