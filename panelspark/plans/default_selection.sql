-- The year and category each export opens with, chosen independently.
WITH y AS (SELECT export_id, year FROM (SELECT export_id, year, min(col_pos) AS f FROM panel GROUP BY ALL)
           QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY f DESC) = 1),
c AS (SELECT export_id, category FROM (SELECT export_id, category, min(col_pos) AS f FROM panel GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY f ASC) = 1),
s AS (SELECT export_id, year, category, count(*) AS n FROM panel GROUP BY ALL)
SELECT y.export_id, y.year, c.category, CAST(coalesce(s.n, 0) AS BIGINT) AS slice_rows
FROM y JOIN c USING (export_id)
LEFT JOIN s ON s.export_id = y.export_id AND s.year = y.year AND s.category = c.category
