-- Per update day and route: stored rows and distinct non-empty DOIs.
SELECT update_date, route,
       count(*)::BIGINT AS n_rows,
       count(DISTINCT CASE WHEN doi <> '' THEN doi END)::BIGINT AS n_dois
FROM flat_works
WHERE update_date IS NOT NULL
GROUP BY 1, 2
