-- Lexicon score and number of lexicon hits of every work's latest abstract.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY doi
            ORDER BY update_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                     source_file DESC NULLS LAST, title DESC NULLS LAST,
                     authors DESC NULLS LAST, abstract DESC NULLS LAST,
                     creation_date DESC NULLS LAST, route DESC NULLS LAST) AS rn
        FROM flat_works
        WHERE doi IS NOT NULL AND doi <> ''
    ) WHERE rn = 1
),
tokens AS (
    SELECT doi, unnest(regexp_extract_all(
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM latest
)
SELECT a.doi,
       coalesce(sum(l.weight), 0)::BIGINT AS score,
       count(l.weight)::BIGINT AS n_hits
FROM latest a
LEFT JOIN tokens t ON t.doi = a.doi
LEFT JOIN lexicon l ON l.word = t.word
GROUP BY a.doi
