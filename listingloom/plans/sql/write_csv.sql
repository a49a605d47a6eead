SELECT record_no, column_no, column_name, value
FROM record_members
JOIN discover_columns ON column_name = name
WHERE value <> ''
