-- Latest version of each DOI whose title and abstract lexicon scores have
-- opposite signs, with both scores.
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
title_tokens AS (
    SELECT doi, unnest(regexp_extract_all(
        lower(replace(regexp_replace(coalesce(title, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM latest
),
abstract_tokens AS (
    SELECT doi, unnest(regexp_extract_all(
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM latest
),
title_scores AS (
    SELECT a.doi, coalesce(sum(l.weight), 0)::BIGINT AS title_score
    FROM latest a LEFT JOIN title_tokens t ON t.doi = a.doi LEFT JOIN lexicon l ON l.word = t.word
    GROUP BY a.doi
),
abstract_scores AS (
    SELECT a.doi, coalesce(sum(l.weight), 0)::BIGINT AS abstract_score
    FROM latest a LEFT JOIN abstract_tokens t ON t.doi = a.doi LEFT JOIN lexicon l ON l.word = t.word
    GROUP BY a.doi
)
SELECT t.doi, t.title_score, a.abstract_score
FROM title_scores t JOIN abstract_scores a USING (doi)
WHERE (t.title_score > 0 AND a.abstract_score < 0) OR (t.title_score < 0 AND a.abstract_score > 0)
