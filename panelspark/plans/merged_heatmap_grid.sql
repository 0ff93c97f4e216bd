-- Year by region grid of merged figures for the busiest statistic's fullest category.
WITH g AS (SELECT year, region, value FROM merged
           WHERE stat_id = (SELECT stat_id FROM fullest_merged_slice)
             AND category = (SELECT category FROM fullest_merged_slice))
SELECT year, region, value,
       CASE WHEN max(value) OVER () <> min(value) OVER ()
            THEN (value - min(value) OVER ()) / (max(value) OVER () - min(value) OVER ()) END AS intensity,
       CAST(row_number() OVER (ORDER BY year ASC, region ASC) AS INTEGER) AS position
FROM g
