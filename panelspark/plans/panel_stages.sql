-- Stages of the tidy panel over the export tables, in plain SQL (DuckDB dialect).
-- Lists are 1-based here; col_pos is the 0-based cell position in a line.
lines_d AS (
  SELECT DISTINCT export_id, line_no, cells FROM export_lines
),
hdr AS (
  SELECT export_id, cells AS header FROM lines_d WHERE line_no = 0
),
cat AS (
  SELECT f.export_id, f.stat_id, f.header_rows, f.downloaded_at, f.arrived_at,
         s.total_label, s.categories
  FROM export_files f JOIN stat_tables s USING (stat_id)
),
hcells AS (
  SELECT export_id, col_pos, header[col_pos + 1] AS header_text
  FROM (SELECT export_id, header, unnest(range(1, len(header))) AS col_pos FROM hdr)
),
hocc AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY export_id, header_text ORDER BY col_pos) - 1 AS INTEGER) AS occurrence
  FROM hcells
),
hchk AS (
  SELECT o.*, c.stat_id, c.categories,
         coalesce(regexp_full_match(o.header_text, '[0-9]{4}'), false) AS is_year,
         o.occurrence >= len(c.categories) AS too_many
  FROM hocc o JOIN cat c USING (export_id)
),
hbad AS (
  SELECT export_id, min(col_pos) AS bad_pos FROM hchk WHERE NOT is_year OR too_many GROUP BY export_id
),
parsed AS (
  SELECT c.*, h.export_id IS NOT NULL AS has_header, b.bad_pos,
         (h.export_id IS NOT NULL AND b.bad_pos IS NULL) AS accepted
  FROM cat c LEFT JOIN hdr h USING (export_id) LEFT JOIN hbad b USING (export_id)
),
labels AS (
  SELECT k.export_id, CAST(k.col_pos AS INTEGER) AS col_pos, CAST(k.header_text AS INTEGER) AS year,
         k.categories[k.occurrence + 1] AS category
  FROM hchk k JOIN parsed p USING (export_id) WHERE p.accepted
),
body AS (
  SELECT l.export_id, p.stat_id, l.line_no, l.cells, l.cells[1] AS first_cell, p.total_label, p.header_rows
  FROM lines_d l JOIN parsed p USING (export_id)
  WHERE p.accepted AND l.line_no >= p.header_rows
),
region_lines AS (
  SELECT * FROM body WHERE first_cell IS NULL OR first_cell <> total_label
),
total_lines AS (
  SELECT * FROM body WHERE first_cell = total_label
),
lookup AS (
  SELECT r.*, coalesce(a.region_name, r.first_cell) AS region, a.alias IS NOT NULL AS renamed, c.code
  FROM region_lines r
  LEFT JOIN region_aliases a ON a.alias = r.first_cell
  LEFT JOIN region_codes c ON c.region_name = coalesce(a.region_name, r.first_cell)
),
cells AS (
  SELECT k.export_id, k.stat_id, k.line_no, lb.col_pos, k.first_cell AS raw_region, k.region, k.code,
         lb.year, lb.category, k.cells[lb.col_pos + 1] AS cell
  FROM lookup k JOIN labels lb ON lb.export_id = k.export_id AND lb.col_pos < len(k.cells)
),
coerced AS (
  SELECT *,
         CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM cells
),
panel AS (
  SELECT export_id, stat_id, line_no, col_pos, region, code, year, category, value
  FROM coerced WHERE value IS NOT NULL
),
totals AS (
  SELECT t.export_id, t.line_no, lb.col_pos, lb.year, lb.category,
         CASE WHEN regexp_full_match(t.cells[lb.col_pos + 1], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(regexp_replace(t.cells[lb.col_pos + 1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM total_lines t JOIN labels lb ON lb.export_id = t.export_id AND lb.col_pos < len(t.cells)
),
layer AS (
  SELECT feature_id, set_id, properties['REGION_CD'] AS code, properties['REGION_NM'] AS region_name,
         geometry.type AS geometry_type, geometry.coordinates AS coordinates
  FROM boundary_features
  WHERE properties['REGION_CD'] IS NOT NULL AND geometry IS NOT NULL
),
cand AS (
  SELECT p.stat_id, p.region, p.year, p.category, p.code, p.value, p.export_id, c.downloaded_at
  FROM panel p JOIN cat c USING (export_id) WHERE p.region IS NOT NULL
),
merged AS (
  SELECT stat_id, region, code, year, category, value, export_id FROM (
    SELECT *, row_number() OVER (PARTITION BY stat_id, region, year, category
                                 ORDER BY downloaded_at DESC, export_id DESC, value DESC) AS rn
    FROM cand) WHERE rn = 1
),
busiest_export AS (
  SELECT export_id FROM panel GROUP BY export_id ORDER BY count(*) DESC, export_id LIMIT 1
),
fullest_slice AS (
  SELECT export_id, year, category FROM panel WHERE export_id = (SELECT export_id FROM busiest_export)
  GROUP BY export_id, year, category ORDER BY count(*) DESC, year DESC, category LIMIT 1
),
busiest_stat AS (
  SELECT stat_id FROM merged GROUP BY stat_id ORDER BY count(*) DESC, stat_id LIMIT 1
),
fullest_merged_slice AS (
  SELECT stat_id, year, category FROM merged WHERE stat_id = (SELECT stat_id FROM busiest_stat)
  GROUP BY stat_id, year, category ORDER BY count(*) DESC, year DESC, category LIMIT 1
),
largest_set AS (
  SELECT set_id FROM layer GROUP BY set_id ORDER BY count(*) DESC, set_id LIMIT 1
),
vt0 AS (
  SELECT export_id, line_no, col_pos, category, value, starts_with(CAST(value AS VARCHAR), '-') AS neg,
         regexp_extract(CAST(abs(value) AS VARCHAR), '^([0-9.]+)', 1) AS mant,
         coalesce(TRY_CAST(regexp_extract(CAST(abs(value) AS VARCHAR), '[eE]([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex
  FROM panel
),
vt1 AS (
  SELECT *, split_part(mant, '.', 1) AS ip,
         CASE WHEN contains(mant, '.') THEN split_part(mant, '.', 2) ELSE '' END AS fp
  FROM vt0
),
vt2 AS (
  SELECT *, length(ip) + ex - (length(ip || fp) - length(ltrim(ip || fp, '0'))) AS pt,
         rtrim(ltrim(ip || fp, '0'), '0') AS dg
  FROM vt1
),
vt3 AS (
  SELECT *,
         CASE WHEN dg = '' OR pt <= 0 THEN '0'
              WHEN pt >= length(dg) THEN dg || repeat('0', pt - length(dg))
              ELSE substr(dg, 1, pt) END AS int_digits,
         CASE WHEN dg <> '' AND pt > 0 AND pt < length(dg) THEN substr(dg, pt + 1)
              WHEN dg <> '' AND pt <= 0 THEN repeat('0', -pt) || dg
              ELSE '0' END AS frac_digits
  FROM vt2
),
value_text AS (
  SELECT export_id, line_no, col_pos, category, value,
         (CASE WHEN neg THEN '-' ELSE '' END) || int_digits || '.' || frac_digits AS plain,
         (CASE WHEN neg THEN '-' ELSE '' END)
           || ltrim(reverse(regexp_replace(reverse(int_digits), '([0-9]{3})', '\1,', 'g')), ',')
           || '.' || frac_digits AS grouped
  FROM vt3
)

