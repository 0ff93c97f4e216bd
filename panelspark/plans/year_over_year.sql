-- Change aligned by region for the busiest export's fullest slice.
WITH q AS (SELECT export_id, category, region, year + 1 AS year, max(value) AS prior FROM panel
           WHERE region IS NOT NULL GROUP BY export_id, category, region, year),
r AS (SELECT p.* FROM panel p JOIN fullest_slice USING (export_id, year, category)),
d AS (SELECT r.line_no, r.region, r.code, r.value, r.value - coalesce(q.prior, 0) AS difference
      FROM r LEFT JOIN q ON q.export_id = r.export_id AND q.category = r.category
                        AND q.region = r.region AND q.year = r.year)
SELECT *, abs(difference) AS difference_abs,
       CAST(row_number() OVER (ORDER BY difference DESC, region ASC NULLS LAST, line_no ASC) AS INTEGER) AS position
FROM d
