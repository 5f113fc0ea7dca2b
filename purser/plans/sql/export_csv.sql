-- The passengers as they come back from CSV: unchanged, except that empty text is null.
SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(sex, '') AS sex,
    nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin,
    nullif(embarked, '') AS embarked
)
FROM passengers_unlabelled
