-- Per abstract token and creation day: rows that hold it and the sum of their lexicon scores.
WITH works AS (
    SELECT row_number() OVER () AS id,
           CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(creation_date, 1, 4) <> '0000'
                THEN try_cast(creation_date AS DATE) END AS day,
           regexp_extract_all(
               lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                             'İ', 'i' || chr(775))), '\p{L}+') AS tokens
    FROM flat_works
),
dated AS (SELECT * FROM works WHERE day IS NOT NULL),
scores AS (
    SELECT id, sum(weight) AS score
    FROM (SELECT id, unnest(tokens) AS word FROM dated) JOIN lexicon USING (word)
    GROUP BY id
)
SELECT word, day AS creation_date, count(*)::BIGINT AS n_docs, coalesce(sum(score), 0)::BIGINT AS total_score
FROM (SELECT id, day, unnest(list_distinct(tokens)) AS word FROM dated) LEFT JOIN scores USING (id)
GROUP BY word, day
