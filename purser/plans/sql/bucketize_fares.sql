-- Every fare's bucket, or why it has none.
WITH passengers AS (
    SELECT 'labelled' AS dataset, * FROM passengers_labelled
    UNION ALL BY NAME
    SELECT 'unlabelled' AS dataset, * FROM passengers_unlabelled
)
SELECT dataset, passenger_id,
       CASE WHEN fare >= 0 AND NOT isnan(fare) THEN
           len(list_filter([10, 20, 30, 40, 60, 120], lambda edge: edge <= fare))::INT
       END AS fare_bucket,
       CASE WHEN fare IS NULL OR isnan(fare) THEN 'missing'
            WHEN fare < 0 THEN 'negative'
            ELSE 'ok' END AS status
FROM passengers
