-- Per author: works (latest versions), first and last creation year, distinct
-- co-authors and the mean lexicon score of works with an abstract.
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
named AS (
    SELECT DISTINCT doi, trim(name, ' ') AS author
    FROM (SELECT doi, unnest(string_split(authors, ', ')) AS name FROM latest)
    WHERE trim(name, ' ') <> ''
),
hits AS (
    SELECT doi, sum(weight) AS score
    FROM (SELECT doi, unnest(regexp_extract_all(
              lower(replace(regexp_replace(abstract, '</?jats:[^>]*>', '', 'g'),
                            'İ', 'i' || chr(775))), '\p{L}+')) AS word
          FROM latest)
    JOIN lexicon USING (word)
    GROUP BY doi
),
works AS (
    SELECT doi,
           CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(creation_date, 1, 4) <> '0000'
                THEN year(try_cast(creation_date AS DATE)) END AS y,
           CASE WHEN abstract <> '' THEN coalesce(score, 0) END AS score
    FROM latest LEFT JOIN hits USING (doi)
),
met AS (
    SELECT a.author, count(DISTINCT b.author) AS n
    FROM named a JOIN named b ON a.doi = b.doi AND a.author <> b.author
    GROUP BY a.author
)
SELECT author, count(*)::BIGINT AS n_works, min(y)::INTEGER AS first_year, max(y)::INTEGER AS last_year,
       coalesce(any_value(met.n), 0)::BIGINT AS n_coauthors, avg(score)::DOUBLE AS sentiment
FROM named JOIN works USING (doi) LEFT JOIN met USING (author)
GROUP BY author
