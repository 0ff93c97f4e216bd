-- Change of merged figures from the previous year, for the busiest statistic's fullest slice.
WITH r AS (SELECT m.* FROM merged m JOIN fullest_merged_slice USING (stat_id, year, category)),
d AS (SELECT r.region, r.code, r.value, r.value - coalesce(p.value, 0) AS difference
      FROM r LEFT JOIN merged p ON p.stat_id = r.stat_id AND p.category = r.category
                               AND p.region = r.region AND p.year = r.year - 1)
SELECT *, abs(difference) AS difference_abs,
       CAST(row_number() OVER (ORDER BY difference DESC, region ASC) AS INTEGER) AS position
FROM d
