SELECT field.key AS field_name,
       CASE field.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
           ELSE lower(field.type)
       END AS value_kind,
       field.key IN ('Id_salon', 'create_date', 'total') AS declared,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM sale_objects, json_each(doc) AS field
GROUP BY ALL
