"""Reference implementations of some of the corpus queries in DuckDB SQL."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

WORDS_OUTSIDE_REPEATS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeated AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM passages
), covered AS (
    SELECT doc_id, place, word, bool_or(starts_repeat) OVER behind AS gone FROM repeated
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

JACCARD_CLASSES = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR place + 3 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_common FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT p.doc_id, p.other FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = p.other
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s"""

DIALOGUES_PER_PARTICIPANT = r"""
WITH defused AS (
    SELECT conv_id, turn,
           regexp_replace(coalesce(role, ''), '<(\|im_(start|end)\|>)', '< \1', 'g') AS role,
           regexp_replace(coalesce(text, ''), '<(\|im_(start|end)\|>)', '< \1', 'g') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), named AS (
    SELECT DISTINCT conv_id, turn, text,
           nullif(array_to_string(regexp_extract_all(role, '[^\x20\x09-\x0D]+'), ' '), '') AS speaker
    FROM defused
), messages AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker NULLS FIRST, text) AS place,
           (place - 1) // 1024 AS part
    FROM named
), participants AS (
    SELECT DISTINCT conv_id, part, speaker AS assistant FROM messages WHERE speaker != 'system'
), segments AS (
    SELECT conv_id, part, assistant, place, speaker = assistant AS trained, text || '<|im_end|>' AS body,
           CASE speaker WHEN assistant THEN 'assistant' WHEN 'system' THEN 'system'
                ELSE 'user name=' || coalesce(speaker, 'unknown') END AS header,
           '<|im_start|>' || header || chr(10) || body || chr(10) AS segment
    FROM messages JOIN participants USING (conv_id, part)
), placed AS (
    SELECT *, sum(length(segment)) OVER (PARTITION BY conv_id, part, assistant ORDER BY place) - 1 AS body_end
    FROM segments
)
SELECT conv_id, part, assistant, count(*)::INT AS n_turns, string_agg(segment, '' ORDER BY place) AS text,
       string_agg((body_end - length(body)) || ':' || body_end, ',' ORDER BY place) FILTER (trained) AS loss_spans
FROM placed GROUP BY ALL"""
