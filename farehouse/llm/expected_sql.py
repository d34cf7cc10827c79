"""DuckDB SQL reference implementations of selected queries, used to compute expected results in tests."""

EXACT_DUPLICATES = r"""
SELECT doc_id,
       first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM (SELECT doc_id, place, words[1:size] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows))
    JOIN windows USING (phrase)
)
SELECT doc_id,
       n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# In lexicographic order, a conversation that is a prefix of any other is also a prefix of the next row.
MAXIMAL_CHATS = r"""
SELECT min(conv_id) AS conv_id, count(*) AS copies, n_turns, text
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(concat('<|im_start|>', role, E'\n', text, E'<|im_end|>\n'), '' ORDER BY turn) AS text
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations)
    GROUP BY conv_id
)
GROUP BY n_turns, text
QUALIFY NOT starts_with(lead(text, 1, '') OVER (ORDER BY text), text)
"""
