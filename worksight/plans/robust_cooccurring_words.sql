-- The 50 words found in the most abstracts mentioning 'robust' (each abstract
-- counted once per word), stop words and 'robust' itself left out.
WITH texts AS (
    SELECT lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                         'İ', 'i' || chr(775))) AS src
    FROM flat_works
),
matched AS (
    SELECT src FROM texts
    WHERE position(' robust ' IN ' ' || regexp_replace(src, '\P{L}+', ' ', 'g') || ' ') > 0
),
words AS (
    SELECT unnest(list_distinct(regexp_extract_all(src, '\p{L}+'))) AS word FROM matched
)
SELECT word, count(*)::BIGINT AS n_docs
FROM words
WHERE word <> 'robust' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word
ORDER BY n_docs DESC, word
LIMIT 50
