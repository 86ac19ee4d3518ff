SELECT *, doc ->> 'Id_salon' AS id_salon,
       CASE
           WHEN time_type IN ('BIGINT', 'UBIGINT') THEN make_timestamp(time_text::BIGINT * 1000000)
           WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:?\d\d)$')
               THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
           WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d') THEN try_cast(time_text AS TIMESTAMP)
       END AS create_date,
       CASE WHEN total_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'total')::DOUBLE END AS total
FROM (
    SELECT *, doc ->> 'create_date' AS time_text, json_type(doc, '$.create_date') AS time_type,
           json_type(doc, '$.total') AS total_type
    FROM sale_objects
)
