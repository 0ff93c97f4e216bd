-- Per exported file: lines, repeats, header verdict, and what it yields.
WITH lc AS (SELECT export_id, count(DISTINCT line_no) AS n_lines, count(*) AS n_rows FROM export_lines GROUP BY export_id),
rl AS (SELECT export_id, count(*) AS n FROM region_lines GROUP BY export_id),
tl AS (SELECT export_id, count(DISTINCT line_no) AS n FROM totals WHERE value IS NOT NULL GROUP BY export_id),
pr AS (SELECT export_id, count(*) AS n, count(*) FILTER (WHERE code IS NULL) AS u FROM panel GROUP BY export_id)
SELECT f.export_id, f.stat_id,
       CAST(coalesce(lc.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(lc.n_rows, 0) - coalesce(lc.n_lines, 0) AS BIGINT) AS n_repeated,
       p.accepted,
       CAST(coalesce(rl.n, 0) AS BIGINT) AS n_region_lines,
       CAST(coalesce(tl.n, 0) AS BIGINT) AS n_total_lines,
       CAST(coalesce(pr.n, 0) AS BIGINT) AS n_panel_rows,
       CAST(coalesce(pr.u, 0) AS BIGINT) AS n_unmapped_rows
FROM export_files f JOIN parsed p USING (export_id)
LEFT JOIN lc USING (export_id) LEFT JOIN rl USING (export_id)
LEFT JOIN tl USING (export_id) LEFT JOIN pr USING (export_id)
