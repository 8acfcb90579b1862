"""Brute-force DuckDB reference queries that reproduce the output of selected jobs."""

EXACT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 5"""

JACCARD_LINK_COUNTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT *,
                string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
            FROM placed)
        WHERE place >= least(n_words, 5)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS size
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
    links AS (
        SELECT c.doc_id, other FROM common c JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * c.size >= 75 * (a.size + b.size - c.size)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles,
        (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
    FROM documents d LEFT JOIN sizes USING (doc_id)"""

JACCARD_JOIN = f"SELECT * EXCLUDE (n_links) FROM ({JACCARD_LINK_COUNTS})"

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS = rf"""
    WITH clauses AS (
        SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM (
            SELECT coalesce(lang, 'und') AS lang,
                unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS clause
            FROM documents)),
    counts AS MATERIALIZED (
        SELECT lang, phrase, count(*) AS a FROM (
            SELECT lang, unnest(
                [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
            ) AS phrase
            FROM clauses, range(1, 6) widths(width))
        GROUP BY ALL HAVING a >= 100),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY ALL),
    candidates AS MATERIALIZED (SELECT *, split(phrase, ' ') AS words FROM counts WHERE len(words) > 1),
    cuts AS (
        SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
        WHERE NOT EXISTS (
            FROM candidates o WHERE o.lang = c.lang AND o.phrase <> c.phrase AND o.a >= c.a
                AND contains(' ' || o.phrase || ' ', ' ' || c.phrase || ' '))),
    scored AS (
        SELECT c.lang, c.phrase, c.a, f.a AS l, s.a AS r, n,
            (1000 * c.a::HUGEINT * n // (f.a::HUGEINT * s.a))::BIGINT AS score
        FROM cuts c JOIN totals USING (lang)
        JOIN counts f ON f.lang = c.lang AND f.phrase = array_to_string(words[:k], ' ')
        JOIN counts s ON s.lang = c.lang AND s.phrase = array_to_string(words[k + 1:], ' ')
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM scored QUALIFY rank <= 2000"""

EXACT_DEDUP = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)"""

# Build trie nodes from ``turns`` (conv_id, depth, role, text), with a root covering all ids in ``conversations``.
TRIE_NODES = r"""
    WITH steps AS (
        SELECT conv_id, depth, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS n_words,
            string_agg(sha256(sha256(role) || text), '') OVER (PARTITION BY conv_id ORDER BY depth) AS path
        FROM turns
        UNION ALL SELECT DISTINCT conv_id, 0, 0, '' FROM conversations),
    nodes AS MATERIALIZED (
        SELECT path, depth, n_words, min(conv_id) AS conv_id, count(*) AS n_convs,
            sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_end), '')) AS ends_sha256
        FROM (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS is_end FROM steps)
        GROUP BY path, depth, n_words),
    related AS MATERIALIZED (
        SELECT n.*, p.conv_id AS parent_conv_id,
            (SELECT count(*) FROM nodes c WHERE c.depth > 0 AND left(c.path, -64) = n.path) AS n_children
        FROM nodes n LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.path = left(n.path, -64)),
    subtrees AS (
        SELECT left(path, 64 * above) AS path, count(*) FILTER (n_children = 0) AS n_leaves,
            sum((n_convs - 1) * n_words)::BIGINT AS saved_tokens
        FROM (SELECT *, unnest(range(depth + 1)) AS above FROM related) GROUP BY 1)
    SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, n_words, ends_sha256
    FROM related JOIN subtrees USING (path)"""

NUMBERED_TURNS = """
    SELECT conv_id, role, text,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS depth
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)"""

CONVERSATION_TRIE = f"WITH turns AS ({NUMBERED_TURNS}) FROM ({TRIE_NODES})"
