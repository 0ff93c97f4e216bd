-- Years without a figure between the first and the last of a merged series, and the exports that list them.
WITH s AS (SELECT stat_id, region, category, min(year) AS a, max(year) AS b FROM merged GROUP BY ALL),
y AS (SELECT stat_id, region, category, CAST(unnest(range(a, b + 1)) AS INTEGER) AS year FROM s),
g AS (SELECT * FROM y ANTI JOIN merged USING (stat_id, region, category, year))
SELECT g.stat_id, g.region, g.category, g.year, count(DISTINCT c.export_id) AS n_listed
FROM g LEFT JOIN cells c USING (stat_id, region, category, year) GROUP BY ALL
