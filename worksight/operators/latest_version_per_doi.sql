-- The latest stored version of each non-empty DOI (exact spelling): latest
-- update day (NULL oldest), then landing time, then greatest remaining text.
SELECT doi, title, authors, abstract, creation_date, route, update_date, source_file, landed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY doi
        ORDER BY update_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                 source_file DESC NULLS LAST, title DESC NULLS LAST,
                 authors DESC NULLS LAST, abstract DESC NULLS LAST,
                 creation_date DESC NULLS LAST, route DESC NULLS LAST) AS rn
    FROM flat_works
    WHERE doi IS NOT NULL AND doi <> ''
)
WHERE rn = 1
