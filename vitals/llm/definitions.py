"""Results of text queries stated in plain SQL for DuckDB, over the table `documents`. The tests compare the two."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_JACCARD_CTES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles, len(shingles) AS size
    FROM worded
), held AS (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a
    JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), grouped AS (
    SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM sets
    JOIN reached USING (doc_id)
    GROUP BY doc_id, size
)
"""

JACCARD_GROUPS_SQL = f"{_JACCARD_CTES} SELECT * FROM grouped"

JACCARD_LINK_COUNTS_SQL = f"""{_JACCARD_CTES}
SELECT *, (SELECT count(*) FROM links WHERE one = doc_id AND other != doc_id) AS n_links FROM grouped
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) sizes (size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1 AND f >= 30
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut_after
    FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND 100 * longer.f >= 80 * c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, tail.f AS r,
        (SELECT sum(f) FROM counts WHERE lang = c.lang AND len(words) = 1)::BIGINT AS n,
        (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score, cut_after
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut_after]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut_after + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, cut_after) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS original, regexp_extract_all(original, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS suffix,
        CASE WHEN original = '' OR regexp_matches(original, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN original
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(original) AS restored_sha256
FROM cut
"""
