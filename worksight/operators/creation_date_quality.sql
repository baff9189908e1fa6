-- Per route: rows, and creation dates that are empty, not a real yyyy-MM-dd
-- date, or a real date later than the update day.
SELECT route,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE creation_date = '')::BIGINT AS n_empty,
       count(*) FILTER (WHERE creation_date <> '' AND (CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(creation_date, 1, 4) <> '0000' THEN try_cast(creation_date AS DATE) END) IS NULL)::BIGINT AS n_impossible,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(creation_date, 1, 4) <> '0000' THEN try_cast(creation_date AS DATE) END) > update_date)::BIGINT AS n_after_update
FROM flat_works
GROUP BY route
