-- Monthly mean lexicon sentiment of works mentioning 'robust', each DOI counted
-- once in its latest stored version, creation dates 2015-01-01 to 2024-12-31.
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
texts AS (
    SELECT
        CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND substr(creation_date, 1, 4) <> '0000'
             THEN try_cast(creation_date AS DATE) END AS day,
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))) AS src
    FROM latest
),
matched AS (
    SELECT row_number() OVER () AS rid, day, src
    FROM texts
    WHERE day BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      AND position(' robust ' IN ' ' || regexp_replace(src, '\P{L}+', ' ', 'g') || ' ') > 0
),
tokens AS (
    SELECT rid, day, unnest(regexp_extract_all(src, '\p{L}+')) AS word FROM matched
),
scores AS (
    SELECT t.rid, t.day, coalesce(sum(l.weight), 0) AS score
    FROM tokens t LEFT JOIN lexicon l ON l.word = t.word
    GROUP BY t.rid, t.day
)
SELECT strftime(day, '%Y-%m') AS period,
       count(*)::BIGINT AS n_docs,
       avg(score)::DOUBLE AS sentiment
FROM scores
GROUP BY 1
ORDER BY 1
