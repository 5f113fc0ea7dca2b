-- Statistics of the finite fares in each passenger's newest update, by travel class and port.
WITH newest AS (
    SELECT pclass, embarked, if(isfinite(fare), fare, NULL) AS fare
    FROM passenger_updates
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT pclass, embarked, count(*) AS n_passengers, avg(fare) AS mean_fare, min(fare) AS min_fare,
       max(fare) AS max_fare, stddev_samp(fare) AS stddev_fare
FROM newest
GROUP BY pclass, embarked
