-- Ranked table of the busiest export's fullest slice, with bars.
WITH r AS (SELECT p.* FROM panel p JOIN fullest_slice USING (export_id, year, category))
SELECT line_no, region, code, value,
       CASE WHEN max(value) OVER () <> 0 THEN value / max(value) OVER () END AS bar,
       CAST(row_number() OVER (ORDER BY value DESC, region ASC NULLS LAST, line_no ASC) AS INTEGER) AS position
FROM r
