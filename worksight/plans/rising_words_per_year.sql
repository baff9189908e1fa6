-- Per creation year, the ten non-stop words whose share of works (latest versions)
-- grew most since the year before.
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
works AS (
    SELECT doi,
           year(CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(creation_date, 1, 4) <> '0000'
                THEN try_cast(creation_date AS DATE) END)::INTEGER AS creation_year,
           regexp_extract_all(
               lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                             'İ', 'i' || chr(775))), '\p{L}+') AS tokens
    FROM latest
),
sizes AS (SELECT creation_year, count(*) AS n FROM works WHERE creation_year IS NOT NULL GROUP BY 1),
counts AS (
    SELECT creation_year, word, count(*) AS n
    FROM (SELECT creation_year, unnest(list_distinct(tokens)) AS word FROM works WHERE creation_year IS NOT NULL)
    WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY 1, 2
),
gains AS (
    SELECT c.creation_year, c.word, c.n AS n_docs, c.n / s.n AS share, coalesce(b.n, 0) / p.n AS prev_share,
           c.n::HUGEINT * p.n - coalesce(b.n, 0)::HUGEINT * s.n AS gain
    FROM counts c
    JOIN sizes s USING (creation_year)
    JOIN sizes p ON p.creation_year = c.creation_year - 1
    LEFT JOIN counts b ON b.creation_year = c.creation_year - 1 AND b.word = c.word
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY creation_year ORDER BY gain DESC, word) AS rank
    FROM gains WHERE gain > 0
)
SELECT creation_year, rank::INTEGER AS rank, word, n_docs::BIGINT AS n_docs, share, prev_share
FROM ranked WHERE rank <= 10
