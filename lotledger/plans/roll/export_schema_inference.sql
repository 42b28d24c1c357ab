-- uses: delivered_fields
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS n_fields, unnest(fields) AS field,
           generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM delivered_fields
),
filled AS (
    SELECT file_name, n_fields, column_no, trim(field) AS value
    FROM cells
    WHERE line_no > 1 AND field <> ''
)
SELECT file_name, column_no,
       translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name,
       count(value) AS n_values,
       CASE WHEN n_values = 0 THEN 'empty'
            WHEN NOT bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'string'
            WHEN bool_or(value LIKE '%.%') THEN 'double'
            WHEN count(try_cast(value AS INTEGER)) = n_values THEN 'int'
            WHEN count(try_cast(value AS BIGINT)) = n_values THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM cells LEFT JOIN filled USING (file_name, n_fields, column_no)
WHERE line_no = 1
GROUP BY file_name, column_no, field
