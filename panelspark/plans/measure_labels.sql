-- Year, category and '<year>_<category>' of every value column of accepted exports.
SELECT export_id, col_pos, year, category, CAST(year AS VARCHAR) || '_' || category AS label FROM labels
