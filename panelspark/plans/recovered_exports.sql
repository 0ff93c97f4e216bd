-- Figures of rejected exports whose columns can be labelled from the sub-header.
WITH usable AS (
  SELECT p.export_id, p.stat_id, p.header_rows, p.total_label, p.categories, l.cells AS names
  FROM parsed p JOIN hdr h USING (export_id) JOIN lines_d l ON l.export_id = p.export_id AND l.line_no = 1
  WHERE NOT p.accepted AND p.header_rows >= 2
    AND NOT EXISTS (SELECT 1 FROM hcells k WHERE k.export_id = p.export_id
                    AND NOT coalesce(regexp_matches(k.header_text, '^[0-9]{4}([^0-9]|\z)'), false))
),
named AS (
  SELECT u.*, k.col_pos, CAST(left(k.header_text, 4) AS INTEGER) AS year, u.names[k.col_pos + 1] AS category
  FROM usable u JOIN hcells k USING (export_id) WHERE list_contains(u.categories, u.names[k.col_pos + 1])
),
columns_once AS (
  SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY export_id, year, category ORDER BY col_pos) = 1
)
SELECT * FROM (
  SELECT n.export_id, n.stat_id, l.line_no, CAST(n.col_pos AS INTEGER) AS col_pos, coalesce(a.region_name, l.cells[1]) AS region,
         c.code, n.year, n.category,
         CASE WHEN regexp_full_match(l.cells[n.col_pos + 1], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(regexp_replace(l.cells[n.col_pos + 1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM columns_once n JOIN lines_d l ON l.export_id = n.export_id AND l.line_no >= n.header_rows
  LEFT JOIN region_aliases a ON a.alias = l.cells[1]
  LEFT JOIN region_codes c ON c.region_name = coalesce(a.region_name, l.cells[1])
  WHERE l.cells[1] IS NULL OR l.cells[1] <> n.total_label
) WHERE value IS NOT NULL
