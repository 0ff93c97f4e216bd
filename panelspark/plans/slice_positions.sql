-- 0-based position of each panel row within its slice, in file order.
SELECT export_id, line_no, col_pos, year, category,
       CAST(row_number() OVER (PARTITION BY export_id, year, category ORDER BY line_no) - 1 AS INTEGER) AS pos
FROM panel
