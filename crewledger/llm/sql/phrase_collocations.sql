WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, array_to_string(words[start:start + length - 1], ' ') AS phrase, length, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - length + 2)) AS start
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS length FROM pieces))
    GROUP BY ALL
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE length = 1 GROUP BY lang
), candidates AS (
    SELECT lang, phrase, length, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE length > 1 AND f >= 100
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, length)) AS k FROM candidates) c
    JOIN sizes USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    WHERE NOT EXISTS (FROM candidates longer
                      WHERE longer.lang = c.lang AND longer.length > c.length AND longer.a >= c.a
                        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
