-- Every delivery on the output topic that isn't blank, with only finite revenues kept.
SELECT msg_partition, msg_offset, broker_time, doc IS NOT NULL AS is_object,
       doc ->> 'Id_salon' AS id_salon, doc ->> 'date_predict' AS date_predict,
       CASE WHEN json_type(doc, '$.revenue_month') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND isfinite(try_cast(doc ->> 'revenue_month' AS DOUBLE))
            THEN (doc ->> 'revenue_month')::DOUBLE END AS revenue_month,
       CASE WHEN json_type(doc, '$.revenue_week') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND isfinite(try_cast(doc ->> 'revenue_week' AS DOUBLE))
            THEN (doc ->> 'revenue_week')::DOUBLE END AS revenue_week
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM message_texts
    WHERE topic = 'output' AND trim(text, E' \t\r\n') <> ''
)
