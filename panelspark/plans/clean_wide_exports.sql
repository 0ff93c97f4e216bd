-- One wide table per statistic from the merged panel: years, categories, then a line per region.
WITH texts AS (
  SELECT value, regexp_replace(any_value(plain), '\.0$', '') AS text FROM value_text GROUP BY value
),
wide_columns AS (
  SELECT stat_id, key_header, year, k, categories[k] AS category FROM (
    SELECT y.stat_id, y.year, s.key_header, s.categories, unnest(range(1, len(s.categories) + 1)) AS k
    FROM (SELECT DISTINCT stat_id, year FROM merged) y JOIN stat_tables s USING (stat_id))
),
listed AS (
  SELECT stat_id, region, CAST(row_number() OVER (PARTITION BY stat_id ORDER BY encode(region)) + 1 AS INTEGER) AS line_no
  FROM (SELECT DISTINCT stat_id, region FROM merged)
)
SELECT stat_id, 0 AS line_no, list_concat([any_value(key_header)], list(lpad(CAST(year AS VARCHAR), 4, '0') ORDER BY year, k)) AS cells
FROM wide_columns GROUP BY stat_id
UNION ALL
SELECT stat_id, 1, list_concat([any_value(key_header)], list(category ORDER BY year, k)) FROM wide_columns GROUP BY stat_id
UNION ALL
SELECT r.stat_id, r.line_no, list_concat([r.region], list(t.text ORDER BY w.year, w.k))
FROM listed r JOIN wide_columns w USING (stat_id)
LEFT JOIN merged m ON m.stat_id = r.stat_id AND m.region = r.region AND m.year = w.year AND m.category = w.category
LEFT JOIN texts t ON t.value = m.value
GROUP BY r.stat_id, r.line_no, r.region
