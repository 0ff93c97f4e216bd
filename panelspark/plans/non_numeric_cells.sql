-- Value cells that are not plain numbers, by exact text.
SELECT cell, count(*) AS n_cells, count(DISTINCT export_id) AS n_exports FROM coerced WHERE value IS NULL GROUP BY cell
