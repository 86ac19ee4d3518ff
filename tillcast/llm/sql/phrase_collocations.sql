WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), openings AS (
    SELECT lang, words[place : place + 3] AS words
    FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM pieces)
), sizes AS (
    SELECT lang, count(*) AS n FROM openings GROUP BY lang
), frequent AS (
    SELECT lang, words[1 : size] AS words, count(*) AS a
    FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS size FROM openings)
    GROUP BY 1, 2
    HAVING count(*) >= 30
), cuts AS (
    SELECT whole.lang, whole.words, whole.a, k, head.a AS l, tail.a AS r,
           (2000000 * whole.a::HUGEINT // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[1 : k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), insides AS (
    SELECT lang, a, len(words) AS size,
           unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM frequent
), free AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts
    WHERE NOT EXISTS (
        SELECT 1 FROM insides
        WHERE insides.lang = cuts.lang AND insides.words = cuts.words
          AND insides.size > len(cuts.words) AND 100 * insides.a >= 80 * cuts.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM free JOIN sizes USING (lang)
QUALIFY rank <= 2000
