"""DuckDB reference queries for testing the corpus queries that can be expressed in SQL."""

ARCHIVED_PAYLOADS_SQL = """
    WITH payload AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               first_value(page_id) OVER same_payload AS first_page,
               payload_bytes >= 100 AND row_number() OVER same_payload > 1 AS repeated
        FROM pages
        WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
    SELECT page_id, payload_bytes, payload_digest,
           if(repeated, 'revisit', 'response') AS record_type,
           if(repeated, first_page, NULL) AS refers_to
    FROM payload
"""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Assumes that pages declare no aliases.
URL_RULE_VERDICTS_SQL = f"""
    WITH rules(verdict, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    page AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         {_LOWER_ASCII}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM page LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_WORDS_SQL = rf"""
    regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}),
                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH item AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
    doc AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    item_window AS (
        SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
        FROM (SELECT *, least(len(words), 13) AS width,
                     unnest(range(1, len(words) - width + 2)) AS place
              FROM item WHERE len(words) > 0)),
    doc_word AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place
                                ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM doc)),
    doc_window AS (
        SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
        FROM doc_word JOIN (SELECT DISTINCT width FROM item_window) ON width <= len(ahead)),
    hit AS (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM doc_window JOIN item_window USING (width, phrase))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM doc LEFT JOIN hit USING (doc_id) GROUP BY doc_id, n_words
"""

# Assumes that all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
    WITH vector AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               list_inner_product(query.components, other.components)::BIGINT AS score
        FROM vector query JOIN vector other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 20 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20
"""
