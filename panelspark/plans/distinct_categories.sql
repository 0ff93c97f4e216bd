-- Categories with data per export, in order of first appearance.
SELECT export_id, category, first_col,
       CAST(row_number() OVER (PARTITION BY export_id ORDER BY first_col ASC) AS INTEGER) AS position
FROM (SELECT export_id, category, min(col_pos) AS first_col FROM panel GROUP BY export_id, category)
