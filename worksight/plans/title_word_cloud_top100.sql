-- The 100 most frequent non-stop title tokens, ties by word.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(lower(replace(regexp_replace(coalesce(title, ''), '</?jats:[^>]*>', '', 'g'), 'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM flat_works
)
SELECT word, count(*)::BIGINT AS freq
FROM tokens
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
ORDER BY freq DESC, word
LIMIT 100
