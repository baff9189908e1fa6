-- Per month of creation (2010-01-01 to 2026-12-31): dated rows, rows whose
-- abstract has the consecutive tokens 'machine learning', and their share.
WITH texts AS (
    SELECT
        CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND substr(creation_date, 1, 4) <> '0000'
             THEN try_cast(creation_date AS DATE) END AS day,
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))) AS src
    FROM flat_works
)
SELECT strftime(day, '%Y-%m') AS period,
       count(*)::BIGINT AS n_all,
       count(*) FILTER (WHERE position(' machine learning ' IN
           ' ' || regexp_replace(src, '\P{L}+', ' ', 'g') || ' ') > 0)::BIGINT AS n_docs,
       (n_docs / n_all)::DOUBLE AS share
FROM texts
WHERE day BETWEEN DATE '2010-01-01' AND DATE '2026-12-31'
GROUP BY 1
ORDER BY 1
