-- Year by region grid of the busiest export's fullest category.
WITH g AS (SELECT p.year, p.region, max(p.value) AS value FROM panel p
           WHERE p.export_id = (SELECT export_id FROM fullest_slice) AND p.category = (SELECT category FROM fullest_slice)
           GROUP BY p.year, p.region)
SELECT year, region, value,
       CASE WHEN max(value) OVER () <> min(value) OVER ()
            THEN (value - min(value) OVER ()) / (max(value) OVER () - min(value) OVER ()) END AS intensity,
       CAST(row_number() OVER (ORDER BY year ASC, region ASC NULLS LAST) AS INTEGER) AS position
FROM g
