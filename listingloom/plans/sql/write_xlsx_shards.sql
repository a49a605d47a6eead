WITH cells AS (
    SELECT record_no, column_no,
           left(regexp_replace(column_name, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', '', 'g'), 32767) AS column_name,
           left(regexp_replace(value, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', '', 'g'), 32767) AS value
    FROM write_csv
)
SELECT * FROM cells WHERE value <> ''
