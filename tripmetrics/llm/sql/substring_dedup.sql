-- The words of each document that lie in a 20-word window which has also started earlier, and a digest of the rest.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
