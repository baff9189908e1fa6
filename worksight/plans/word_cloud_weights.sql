-- The word cloud with display weights: square root of each count times 0.02.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'), 'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM flat_works
)
SELECT word, count(*)::BIGINT AS freq, sqrt(count(*)) * 0.02 AS weight
FROM tokens
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
ORDER BY freq DESC, word
LIMIT 100
