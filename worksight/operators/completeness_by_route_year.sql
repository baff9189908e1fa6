-- Per route and creation year (NULL for missing or impossible dates): rows,
-- rows missing each field, and distinct non-empty DOIs.
SELECT route,
       year(CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(creation_date, 1, 4) <> '0000' THEN try_cast(creation_date AS DATE) END)::INTEGER AS creation_year,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE coalesce(doi, '') = '')::BIGINT AS n_no_doi,
       count(*) FILTER (WHERE coalesce(title, '') = '')::BIGINT AS n_no_title,
       count(*) FILTER (WHERE coalesce(authors, '') = '')::BIGINT AS n_no_authors,
       count(*) FILTER (WHERE coalesce(abstract, '') = '')::BIGINT AS n_no_abstract,
       count(DISTINCT CASE WHEN doi <> '' THEN doi END)::BIGINT AS n_dois
FROM flat_works
GROUP BY 1, 2
