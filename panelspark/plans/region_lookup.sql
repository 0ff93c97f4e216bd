-- Region lines with canonical name and administrative code.
SELECT export_id, line_no, first_cell AS raw_region, region, code, renamed FROM lookup
