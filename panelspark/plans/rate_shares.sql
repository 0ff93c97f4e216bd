-- Donut segments of the busiest export's opening category: the share and its remainder.
WITH c AS (SELECT category FROM panel WHERE export_id = (SELECT export_id FROM busiest_export)
           GROUP BY category ORDER BY min(col_pos) LIMIT 1),
v AS (SELECT * FROM value_text WHERE category = (SELECT category FROM c))
SELECT export_id, line_no, col_pos, '' AS topic, 100 - value AS pct, plain || ' %' AS label FROM v
UNION ALL
SELECT export_id, line_no, col_pos, category AS topic, value AS pct, plain || ' %' AS label FROM v
