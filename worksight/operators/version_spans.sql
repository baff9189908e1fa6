-- Per DOI, the spans of time during which one stored row was its latest version:
-- of each landing moment the row that was the latest of all landed until then.
WITH ranked AS (
    SELECT DISTINCT doi, title, authors, abstract, creation_date, route, update_date, source_file, landed_at,
           dense_rank() OVER (
               PARTITION BY doi
               ORDER BY update_date NULLS FIRST, landed_at NULLS FIRST, source_file NULLS FIRST,
                        title NULLS FIRST, authors NULLS FIRST, abstract NULLS FIRST,
                        creation_date NULLS FIRST, route NULLS FIRST) AS age
    FROM flat_works
    WHERE doi IS NOT NULL AND doi <> ''
),
taken AS (
    SELECT *, max(age) OVER (PARTITION BY doi ORDER BY landed_at RANGE UNBOUNDED PRECEDING) AS newest
    FROM ranked
)
SELECT doi, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY doi ORDER BY landed_at) AS valid_until,
       title, authors, abstract, creation_date, route, update_date, source_file
FROM taken
WHERE age = newest
