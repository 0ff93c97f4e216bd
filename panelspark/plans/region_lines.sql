-- Region lines of accepted exports: below the header rows, total lines removed.
SELECT export_id, line_no, first_cell AS raw_region, CAST(len(cells) AS INTEGER) AS n_cells FROM region_lines
