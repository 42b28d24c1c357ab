SELECT row_number() OVER () AS column_no, column_name, column_type FROM (DESCRIBE tax_report)
