-- Per non-empty DOI: stored rows, distinct update days, first and last update,
-- distinct routes and distinct non-NULL titles.
SELECT doi,
       count(*)::BIGINT AS n_rows,
       count(DISTINCT update_date)::BIGINT AS n_update_days,
       min(update_date) AS first_update,
       max(update_date) AS last_update,
       count(DISTINCT route)::BIGINT AS n_routes,
       count(DISTINCT title)::BIGINT AS n_titles
FROM flat_works
WHERE doi IS NOT NULL AND doi <> ''
GROUP BY doi
