SELECT name AS column_name,
       (row_number() OVER (ORDER BY min([record_no, pos])) - 1)::INTEGER AS column_no,
       count(*) AS records
FROM record_members
GROUP BY name
