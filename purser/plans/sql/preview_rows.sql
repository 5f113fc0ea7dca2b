-- The first 20 passengers to be scored, after the port and fare fills.
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS row_no,
       * REPLACE (
           if(isnan(age), NULL, age) AS age,
           if(NOT isnan(fare), fare, 10.5) AS fare,
           coalesce(embarked, 'C') AS embarked
       ),
       regexp_extract(name, '(\w+)[.]', 1) AS salutation
FROM passengers_unlabelled
ORDER BY passenger_id
LIMIT 20
