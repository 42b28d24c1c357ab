-- uses: delivered_fields, roll_columns
SELECT file_name
FROM delivered_fields
WHERE line_no = 1
  AND [lower(field) FOR field IN fields]
      = (SELECT list(column_name ORDER BY column_no) FROM roll_columns)
