-- Every stored row with a typed creation date and year; NULL DOI and title become ''.
SELECT coalesce(doi, '') AS doi,
       coalesce(title, '') AS title,
       authors,
       abstract,
       CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND substr(creation_date, 1, 4) <> '0000'
            THEN try_cast(creation_date AS DATE) END AS creation_date,
       year(CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND substr(creation_date, 1, 4) <> '0000'
                 THEN try_cast(creation_date AS DATE) END)::INTEGER AS creation_year,
       route, update_date, source_file, landed_at
FROM flat_works
