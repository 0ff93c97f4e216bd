-- Region names of panel rows that found no code.
SELECT region, count(*) AS n_rows, count(DISTINCT export_id) AS n_exports FROM panel WHERE code IS NULL GROUP BY region
