-- Every sale message, with its payload as `doc` if that is one JSON object.
SELECT *, coalesce(trim(text, E' \t\r\n') = '', true) AS blank,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM message_texts
WHERE topic = 'input'
