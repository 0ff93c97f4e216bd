-- Numeric cells of the total lines, per export, year and category.
SELECT export_id, line_no, col_pos, year, category, value FROM totals WHERE value IS NOT NULL
