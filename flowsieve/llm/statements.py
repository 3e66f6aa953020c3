"""Reference implementations of selected queries in plain DuckDB SQL, used as test oracles.

Each statement expects the tables of a corpus directory to be registered as views of the same name.
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, word,
           CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), covered AS (
    SELECT doc_id, place, word,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS cut
    FROM (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS is_repeated FROM runs)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = r"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_VECTORS_SQL = r"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_zip(asked.vector, other.vector) AS pairs,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN pairs]), 0) AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""
