"""Brute-force DuckDB reference queries for the corpus jobs with exactly defined results."""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: array_to_string(words[i:i + 2], ' ')))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT b, other FROM reached JOIN links ON a = doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.93),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT b, other FROM reached JOIN links ON a = vec_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

# DuckDB has no CRC-32, so each document's ``held_out`` flag is read from a ``folds`` table.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
extent AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1)::DOUBLE / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), extent GROUP BY ALL
"""
