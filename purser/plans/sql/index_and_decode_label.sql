-- Every label as its frequency-ordered index, and as text.
WITH numbers AS (
    SELECT survived,
           (row_number() OVER (ORDER BY count(*) DESC, survived::VARCHAR) - 1)::INT AS label_index
    FROM passengers_labelled
    WHERE survived IS NOT NULL
    GROUP BY survived
)
SELECT passenger_id, label_index, survived::VARCHAR AS decoded_label
FROM passengers_labelled LEFT JOIN numbers USING (survived)
