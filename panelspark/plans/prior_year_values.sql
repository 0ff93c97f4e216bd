-- Every panel row with the same region's largest value one year earlier.
SELECT p.export_id, p.line_no, p.col_pos, p.region, p.year, p.value, q.prior_value
FROM panel p LEFT JOIN (
  SELECT export_id, category, region, year + 1 AS year, max(value) AS prior_value
  FROM panel WHERE region IS NOT NULL GROUP BY export_id, category, region, year) q
ON q.export_id = p.export_id AND q.category = p.category AND q.region = p.region AND q.year = p.year
