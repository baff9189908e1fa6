-- Token list of every work's latest abstract, stop words kept.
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
)
SELECT doi,
       regexp_extract_all(
           lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                         'İ', 'i' || chr(775))), '\p{L}+') AS tokens,
       len(tokens)::INTEGER AS n_tokens
FROM latest
