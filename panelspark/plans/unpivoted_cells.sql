-- One row per existing value cell of every region line.
SELECT export_id, line_no, col_pos, region, code, year, category, cell FROM cells
