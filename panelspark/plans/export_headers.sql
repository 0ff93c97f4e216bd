-- Per exported file: key header, number of value columns, declared header rows, line count.
SELECT f.export_id, f.stat_id, h.header[1] AS key_header,
       CAST(len(h.header) - 1 AS INTEGER) AS n_value_columns, f.header_rows,
       CAST(coalesce(n.n_lines, 0) AS BIGINT) AS n_lines
FROM export_files f
LEFT JOIN hdr h USING (export_id)
LEFT JOIN (SELECT export_id, count(DISTINCT line_no) AS n_lines FROM export_lines GROUP BY export_id) n USING (export_id)
