"""The phrase job of this package as one DuckDB statement over a view named documents, to compare results with."""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
texts AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
runs AS (
    SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
    FROM texts, range(1, 4) AS sizes(k)
),
counts AS (SELECT lang, words, count(*) AS a FROM runs GROUP BY lang, words HAVING count(*) >= 10 OR len(words) = 1),
sizes AS (SELECT lang, sum(a) AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
phrases AS (SELECT * FROM counts WHERE len(words) > 1 AND a >= 10),
longer AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM phrases WHERE len(words) = 3
),
kept AS (
    SELECT * FROM phrases p WHERE NOT EXISTS (
        SELECT 1 FROM longer WHERE longer.lang = p.lang AND longer.words = p.words AND 100 * longer.a >= 50 * p.a)
),
cuts AS (
    SELECT p.lang, p.words, p.a, k, l.a AS l, r.a AS r,
           1000000::HUGEINT * p.a * p.a // (l.a::HUGEINT * r.a) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM kept) p
    JOIN counts l ON l.lang = p.lang AND l.words = p.words[1:k]
    JOIN counts r ON r.lang = p.lang AND r.words = p.words[k + 1:]
),
lowest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM lowest JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""
