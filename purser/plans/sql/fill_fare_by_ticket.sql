-- Fares filled with the labelled median of the ticket, or else of all.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
),
known AS (
    SELECT ticket, fare FROM passengers_labelled WHERE NOT isnan(fare)
),
medians AS (
    SELECT ticket, quantile_disc(fare, 0.5) AS middle FROM known GROUP BY ticket
)
SELECT dataset, passenger_id,
       coalesce(if(isnan(p.fare), NULL, p.fare), middle,
                (SELECT quantile_disc(fare, 0.5) FROM known)) AS fare,
       CASE WHEN NOT isnan(p.fare) THEN 'given'
            WHEN middle IS NOT NULL THEN 'ticket'
            ELSE 'overall' END AS origin
FROM passengers AS p
LEFT JOIN medians USING (ticket)
