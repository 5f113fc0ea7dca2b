-- Every passenger's newest update, or their original record if they have none.
SELECT passenger_id, update_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM (FROM passenger_updates UNION ALL BY NAME FROM passengers_unlabelled)
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
