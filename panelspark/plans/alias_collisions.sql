-- Regions listed on two or more lines of one export for one year and category.
SELECT export_id, region, year, category, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       list_sort(list_distinct(list(raw_region))) AS raw_names
FROM coerced WHERE value IS NOT NULL AND region IS NOT NULL
GROUP BY export_id, region, year, category HAVING count(*) >= 2
