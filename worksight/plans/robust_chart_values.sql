-- The daily 'robust' sentiment series (2015-01-01 to 2024-12-31) with the
-- chart's polarity (zero is positive) and bar height (0 drawn as 0.01).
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
),
series AS (
SELECT strftime(day, '%Y-%m-%d') AS period,
       count(*)::BIGINT AS n_docs,
       avg(score)::DOUBLE AS sentiment
FROM scores
GROUP BY 1
)
SELECT period, n_docs, sentiment,
       CASE WHEN sentiment >= 0 THEN 'positive' ELSE 'negative' END AS polarity,
       CASE WHEN sentiment = 0 THEN 0.01 ELSE sentiment END::DOUBLE AS bar_value
FROM series
ORDER BY period
