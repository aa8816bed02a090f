"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

from lapsewatch.llm.corpus import WORD_PATTERN

_WORDS_EXPR = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"
_LOWER_WORDS_EXPR = _WORDS_EXPR.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

# Connected components: label each linked ID with its smallest reachable ID. links (a, b) must contain both directions.
_COMPONENTS_CTE = """
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
components AS (SELECT a AS id, min(b) AS component FROM reached GROUP BY a)"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM vectors one JOIN vectors other USING (label)
    WHERE a != b
        AND CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) END
            >= 0.93),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(component, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS_EXPR} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM postings one JOIN postings other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component, doc_id) AS component_id
FROM sets LEFT JOIN components ON id = doc_id"""

REPEATED_PASSAGES = f"""
WITH placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest([array_to_string(words[n : n + 19], ' ') FOR n IN range(1, len(words) - 18)]) AS passage
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents)),
judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM placed),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

_ALPHANUMERIC_WORDS_EXPR = _LOWER_WORDS_EXPR.replace(
    WORD_PATTERN, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_EXPR} AS words FROM documents),
phrases AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
        unnest([array_to_string(words[n : n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS_EXPR} AS words FROM benchmark) WHERE len(words) > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM phrases) ON len(words) >= width),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN phrases USING (width, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
