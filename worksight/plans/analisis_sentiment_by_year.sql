-- Yearly mean lexicon sentiment of rows whose abstract mentions 'análisis',
-- creation dates 1995-01-01 to 2026-12-31 inclusive.
WITH texts AS (
    SELECT
        CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND substr(creation_date, 1, 4) <> '0000'
             THEN try_cast(creation_date AS DATE) END AS day,
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))) AS src
    FROM flat_works
),
matched AS (
    SELECT row_number() OVER () AS rid, day, src
    FROM texts
    WHERE day BETWEEN DATE '1995-01-01' AND DATE '2026-12-31'
      AND position(' análisis ' IN ' ' || regexp_replace(src, '\P{L}+', ' ', 'g') || ' ') > 0
),
tokens AS (
    SELECT rid, day, unnest(regexp_extract_all(src, '\p{L}+')) AS word FROM matched
),
scores AS (
    SELECT t.rid, t.day, coalesce(sum(l.weight), 0) AS score
    FROM tokens t LEFT JOIN lexicon l ON l.word = t.word
    GROUP BY t.rid, t.day
)
SELECT strftime(day, '%Y') AS period,
       count(*)::BIGINT AS n_docs,
       avg(score)::DOUBLE AS sentiment
FROM scores
GROUP BY 1
ORDER BY 1
