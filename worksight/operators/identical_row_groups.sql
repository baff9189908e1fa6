-- Groups of stored rows identical in all nine columns (NULL equal to NULL)
-- with more than one member, and their size.
SELECT doi, title, authors, abstract, creation_date, route, update_date, source_file, landed_at,
       count(*)::BIGINT AS copies
FROM flat_works
GROUP BY ALL
HAVING count(*) > 1
