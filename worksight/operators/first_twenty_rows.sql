-- The first twenty stored rows ordered by every column, DOI first, NULL first.
SELECT row_number() OVER (
           ORDER BY doi NULLS FIRST, title NULLS FIRST, authors NULLS FIRST,
                    abstract NULLS FIRST, creation_date NULLS FIRST, route NULLS FIRST,
                    update_date NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST
       )::INTEGER AS rank,
       doi, title, authors, abstract, creation_date, route, update_date, source_file, landed_at
FROM flat_works
QUALIFY rank <= 20
