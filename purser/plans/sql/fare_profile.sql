-- Statistics of the finite fares by travel class and port.
SELECT (row_number() OVER (ORDER BY pclass NULLS FIRST, embarked NULLS FIRST))::INT AS row_no,
       pclass, embarked, count(*) AS n_rows, avg(fare) AS mean_fare, min(fare) AS min_fare,
       max(fare) AS max_fare, stddev_samp(fare) AS stddev_fare
FROM (SELECT pclass, embarked, if(isfinite(fare), fare, NULL) AS fare FROM passengers_labelled)
GROUP BY pclass, embarked
