-- Stored rows updated on or after 2026-06-01.
SELECT * FROM flat_works WHERE update_date >= DATE '2026-06-01'
