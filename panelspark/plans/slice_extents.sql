-- Per slice: cells listed, cells with a number, smallest and largest value.
SELECT export_id, year, category, count(*) AS n_cells, count(value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM coerced GROUP BY export_id, year, category
