-- Ranked merged figures of the busiest statistic's fullest slice.
WITH r AS (SELECT m.* FROM merged m JOIN fullest_merged_slice USING (stat_id, year, category))
SELECT region, code, value,
       CASE WHEN max(value) OVER () <> 0 THEN value / max(value) OVER () END AS bar,
       CAST(row_number() OVER (ORDER BY value DESC, region ASC) AS INTEGER) AS position, export_id
FROM r
