-- One row per record and roll column. The value is null where the text does not fit the type.
-- uses: delivered_fields, accepted_files, roll_columns
SELECT file_name, line_no, len(fields) AS n_fields, column_name,
       nullif(fields[column_no], '') AS written,
       CASE WHEN column_type = 'VARCHAR' THEN written
            WHEN NOT regexp_full_match(trim(written), '[+-]?\d+(\.\d\d?)?') THEN NULL
            WHEN column_type LIKE 'DECIMAL%' THEN try_cast(written AS DECIMAL(12, 2))::VARCHAR
            WHEN written LIKE '%.%' THEN NULL
            WHEN column_type = 'INTEGER' THEN try_cast(written AS INTEGER)::VARCHAR
            ELSE try_cast(written AS BIGINT)::VARCHAR END AS value
FROM delivered_fields JOIN accepted_files USING (file_name), roll_columns
WHERE line_no > 1
