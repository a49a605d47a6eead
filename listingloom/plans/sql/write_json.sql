SELECT record_no, name AS field, '' AS token_member, value
FROM record_members
UNION ALL
SELECT record_no, 'ajax_data', unnest(['id', 't', 'h', 'rf']),
       unnest([ajax_data.id, ajax_data.t, ajax_data.h, ajax_data.rf])
FROM ordered_records
WHERE ajax_data IS NOT NULL
