-- Missing values, unseen categories and late arrivals among the distinct updates of each UTC day.
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date,
       count(*) AS n_updates,
       count(*) FILTER (age IS NULL OR isnan(age)) AS missing_age,
       count(*) FILTER (fare IS NULL OR isnan(fare)) AS missing_fare,
       count(*) FILTER (embarked IS NULL) AS missing_port,
       count(*) FILTER (is_unseen) AS n_unseen,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3_600_000_000) AS n_late
FROM (
    SELECT DISTINCT *,
           (u.sex IS NOT NULL AND NOT EXISTS (FROM passengers_labelled WHERE sex = u.sex))
           OR (u.embarked IS NOT NULL
               AND NOT EXISTS (FROM passengers_labelled WHERE embarked = u.embarked)) AS is_unseen
    FROM passenger_updates AS u
)
GROUP BY ALL
