-- Years with data per export, in reverse order of first appearance.
SELECT export_id, year, first_col,
       CAST(row_number() OVER (PARTITION BY export_id ORDER BY first_col DESC) AS INTEGER) AS position
FROM (SELECT export_id, year, min(col_pos) AS first_col FROM panel GROUP BY export_id, year)
