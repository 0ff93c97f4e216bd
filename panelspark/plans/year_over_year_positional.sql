-- Change aligned by listed position for the busiest export's fullest slice.
WITH n AS (SELECT export_id, year, category, line_no, region, code, value,
                  CAST(row_number() OVER (PARTITION BY export_id, year, category ORDER BY line_no) - 1 AS INTEGER) AS pos
           FROM panel),
c AS (SELECT n.* FROM n JOIN fullest_slice USING (export_id, year, category)),
d AS (SELECT c.line_no, c.pos, c.region, c.code, c.value, c.value - coalesce(p.value, 0) AS difference
      FROM c LEFT JOIN n p ON p.export_id = c.export_id AND p.category = c.category
                          AND p.year = c.year - 1 AND p.pos = c.pos)
SELECT *, abs(difference) AS difference_abs,
       CAST(row_number() OVER (ORDER BY difference DESC, region ASC NULLS LAST, line_no ASC) AS INTEGER) AS position
FROM d
