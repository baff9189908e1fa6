-- Occurrences of every abstract token over all rows, stop words left out.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'), 'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM flat_works
)
SELECT word, count(*)::BIGINT AS freq
FROM tokens
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
