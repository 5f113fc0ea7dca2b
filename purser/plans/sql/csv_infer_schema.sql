-- Each file's columns, with the narrowest type that holds all their values.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS line FROM manifest_lines
),
intact AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS f
    FROM lines
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')
),
fields AS (
    SELECT file_id, line_no, len(f) AS n_fields, generate_subscripts(f, 1) AS field_no,
           unnest(f) AS text
    FROM intact
)
SELECT header.file_id, header.field_no::INT AS field_no, header.text AS column_name,
       coalesce((['int', 'bigint', 'double', 'string'])[max(CASE
           WHEN try_cast(regexp_extract(body.text, '^-?[0-9]+$') AS INT) IS NOT NULL THEN 1
           WHEN try_cast(regexp_extract(body.text, '^-?[0-9]+$') AS BIGINT) IS NOT NULL THEN 2
           WHEN regexp_full_match(body.text, '-?[0-9]+(\.[0-9]+)?') THEN 3
           WHEN body.text <> '' THEN 4
       END)], 'string') AS data_type,
       count(*) FILTER (body.text = '') AS n_empty
FROM (SELECT * FROM fields WHERE line_no = 1) AS header
LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1) AS body USING (file_id, n_fields, field_no)
GROUP BY header.file_id, header.field_no, header.text
