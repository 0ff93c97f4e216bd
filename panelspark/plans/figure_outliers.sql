-- Figures over 3.5 usual distances from the median of their series, or off a median that most of it equals.
WITH a AS (SELECT *, median(value) OVER s AS median, count(*) OVER s AS n, max(value) OVER (PARTITION BY stat_id, year, category) AS largest
           FROM merged WINDOW s AS (PARTITION BY stat_id, region, category)),
b AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY stat_id, region, category) AS mad FROM a WHERE n >= 5),
c AS (SELECT *, CASE WHEN mad > 0 THEN 0.6745 * abs(value - median) / mad END AS score FROM b)
SELECT stat_id, region, category, year, value, export_id, median, mad, score, value = largest AS sets_scale
FROM c WHERE score > 3.5 OR (mad = 0 AND value <> median)
