-- The messages of both topics with their payloads as text. Bytes that aren't UTF-8 read as U+FFFD.
SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
       coalesce(try(decode(payload)), array_to_string([
           coalesce(try(decode(unhex(bytes))), chr(65533))
           FOR bytes IN regexp_extract_all(hex(payload), '[CD].[89AB].|E.(?:[89AB].){2}|F.(?:[89AB].){3}|..')
       ], '')) AS text
FROM (
    SELECT 'input' AS topic, * FROM sale_messages
    UNION ALL
    SELECT 'output', * FROM forecast_messages
)
