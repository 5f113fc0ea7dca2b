-- The raw lines that load cleanly, as typed rows.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS line FROM manifest_lines WHERE line_no <> 1
),
intact AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) AS given
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')
),
aligned AS (
    SELECT *, if(dataset = 'labelled', given, [given[1], NULL] || given[2:]) AS f FROM intact
),
typed AS (
    SELECT file_id, line_no, dataset, f,
           try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS passenger_id,
           try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS INT) AS survived,
           try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS INT) AS pclass,
           f[4] AS name,
           f[5] AS sex,
           try_cast(regexp_extract(f[6], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS age,
           try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS INT) AS sibsp,
           try_cast(regexp_extract(f[8], '^-?[0-9]+$') AS INT) AS parch,
           f[9] AS ticket,
           try_cast(regexp_extract(f[10], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS fare,
           f[11] AS cabin,
           f[12] AS embarked
    FROM aligned
    WHERE len(f) = 12
)
SELECT * EXCLUDE (f)
FROM typed
WHERE passenger_id IS NOT NULL
  AND list_count([f[1], f[2], f[3], f[6], f[7], f[8], f[10]]) = len(list_filter(
      [passenger_id, survived, pclass, age, sibsp, parch, fare], lambda n: isfinite(n)))
