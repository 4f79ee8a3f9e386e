"""DuckDB reference queries for the SQL-expressible parts of the text jobs, used in parity tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

DUPLICATE_GROUPS = r"""
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept, text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
           translate(unnest(list_append({_WORDS_EXPR}, ' ')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
