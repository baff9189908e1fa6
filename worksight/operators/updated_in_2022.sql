-- Stored rows whose update day lies in 2022.
SELECT * FROM flat_works WHERE update_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
