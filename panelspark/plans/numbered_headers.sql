-- Value-column header names numbered by occurrence: 2023, 2023.1, 2023.2.
SELECT export_id, CAST(col_pos AS INTEGER) AS col_pos, header_text, occurrence,
       CASE WHEN occurrence = 0 THEN header_text ELSE header_text || '.' || CAST(occurrence AS VARCHAR) END AS name
FROM hocc
