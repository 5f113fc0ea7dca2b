-- The raw lines that cannot be loaded, each with the first reason that applies.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS line FROM manifest_lines
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS given FROM lines
),
aligned AS (
    SELECT *, list_transform(
        if(dataset = 'labelled', given, [given[1], ''] || given[2:]),
        lambda f: if(f LIKE '"%', f[2:-2], f)
    ) AS f
    FROM split
),
judged AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line = '' THEN 'skipped'
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'shape'
        WHEN len(f) <> 12 THEN 'shape'
        WHEN f[1] <> '' AND try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) IS NULL
            THEN 'number'
        WHEN list_bool_or(list_transform([f[2], f[3], f[7], f[8]], lambda n:
            n <> '' AND try_cast(regexp_extract(n, '^-?[0-9]+$') AS INT) IS NULL
        )) THEN 'number'
        WHEN list_bool_or(list_transform([f[6], f[10]], lambda n: n <> ''
            AND isfinite(try_cast(regexp_extract(n, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) IS NOT TRUE
        )) THEN 'number'
        WHEN f[1] = '' THEN 'no_id'
        ELSE 'accepted'
    END AS verdict
    FROM aligned
)
SELECT file_id, line_no, verdict AS reason, line_text
FROM judged
WHERE verdict NOT IN ('skipped', 'accepted')
