"""Reference implementations of the corpus queries expressible in DuckDB SQL. Used only in tests."""

from churnlake.llm.columns import WORD_PATTERN

WARC_ROUND_TRIP = """
    WITH stored AS (
        SELECT page_id, url, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id,
            unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(32), lambda digit:
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1]
        ), '') AS payload_digest,
        if(page_id = response_id, 'response', 'revisit') AS record_type,
        nullif(response_id, page_id) AS refers_to, url, true AS is_intact
    FROM stored
"""

EMBEDDING_NEAR_DUPLICATES = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT one.vec_id, other.vec_id AS other_id
        FROM usable one JOIN usable other ON len(one.vector) = len(other.vector)
        WHERE one.vec_id <> other.vec_id
            AND list_cosine_similarity(one.vector, other.vector) >= 0.95),
    reached AS (
        SELECT vec_id, vec_id AS reached_id FROM embeddings
        UNION SELECT reached.vec_id, other_id FROM reached JOIN links ON links.vec_id = reached_id)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(reached_id) AS component_id, vec_id = min(reached_id) AS kept
    FROM reached GROUP BY vec_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents)),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS phrase
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
            AS removed
        FROM (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
