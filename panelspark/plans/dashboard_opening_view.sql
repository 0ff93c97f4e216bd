-- The ranked table each export opens on: default year and category.
WITH y AS (SELECT export_id, year FROM (SELECT export_id, year, min(col_pos) AS f FROM panel GROUP BY ALL)
           QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY f DESC) = 1),
c AS (SELECT export_id, category FROM (SELECT export_id, category, min(col_pos) AS f FROM panel GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY f ASC) = 1),
r AS (SELECT p.* FROM panel p JOIN y USING (export_id, year) JOIN c USING (export_id, category))
SELECT export_id, year, category, line_no, region, code, value,
       CASE WHEN max(value) OVER w <> 0 THEN value / max(value) OVER w END AS bar,
       CAST(row_number() OVER (PARTITION BY export_id, year, category
                               ORDER BY value DESC, region ASC NULLS LAST, line_no ASC) AS INTEGER) AS position
FROM r WINDOW w AS (PARTITION BY export_id, year, category)
