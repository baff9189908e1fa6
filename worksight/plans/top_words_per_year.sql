-- The ten most frequent non-stop abstract tokens of each creation year, ranked.
WITH dated AS (
    SELECT year(CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND substr(creation_date, 1, 4) <> '0000'
                     THEN try_cast(creation_date AS DATE) END)::INTEGER AS creation_year,
           abstract
    FROM flat_works
),
tokens AS (
    SELECT creation_year, unnest(regexp_extract_all(lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'), 'İ', 'i' || chr(775))), '\p{L}+')) AS word
    FROM dated WHERE creation_year IS NOT NULL
),
counts AS (
    SELECT creation_year, word, count(*)::BIGINT AS freq
    FROM tokens WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY creation_year ORDER BY freq DESC, word) AS rank
    FROM counts
)
SELECT creation_year, rank::INTEGER AS rank, word, freq FROM ranked WHERE rank <= 10
