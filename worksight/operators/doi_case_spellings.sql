-- Lower-cased DOIs stored under at least two spellings, with the rows behind them.
SELECT lower(replace(doi, 'İ', 'i' || chr(775))) AS doi_lower,
       count(DISTINCT doi)::BIGINT AS n_spellings,
       count(*)::BIGINT AS n_rows
FROM flat_works
WHERE doi IS NOT NULL AND doi <> ''
GROUP BY 1
HAVING count(DISTINCT doi) >= 2
