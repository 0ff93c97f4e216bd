-- Every value cell parsed as a plain number, or null.
SELECT export_id, line_no, col_pos, cell, value, value IS NOT NULL AS is_number FROM coerced
