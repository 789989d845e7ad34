"""DuckDB SQL equivalents of selected corpus queries."""

from string import ascii_lowercase, ascii_uppercase

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([words[i:i + more] FOR i IN range(1, len(words) - more + 1)]) AS words
        FROM worded, range(3) lengths(more)
    ) GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM inner_pairs i WHERE (i.lang, i.words) = (c.lang, c.words) AND 100 * i.a >= 50 * c.a
    )
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
    USING (lang)
QUALIFY rank <= 2000
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

FILL_IN_MIDDLE = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
        len(tokens) AS n,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), parts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[:low], ''), '') AS head,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""
