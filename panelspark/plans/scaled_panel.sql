-- Every panel row with its bar (against the slice maximum) and colour intensity.
SELECT p.export_id, p.line_no, p.col_pos, p.value,
       CASE WHEN s.hi <> 0 THEN p.value / s.hi END AS bar,
       CASE WHEN s.hi <> s.lo THEN (p.value - s.lo) / (s.hi - s.lo) END AS intensity
FROM panel p JOIN (SELECT export_id, year, category, min(value) AS lo, max(value) AS hi FROM panel GROUP BY ALL) s
USING (export_id, year, category)
