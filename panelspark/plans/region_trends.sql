-- Least-squares slope of every merged series, from years counted from its first.
WITH s AS (SELECT *, year - min(year) OVER (PARTITION BY stat_id, region, category) AS x FROM merged),
t AS (SELECT stat_id, region, category, any_value(code) AS code, count(*) AS n, min(year) AS first_year, max(year) AS last_year,
             sum(x) AS sx, sum(x * x) AS sxx, sum(value) AS sy, sum(x * value) AS sxy FROM s GROUP BY ALL)
SELECT stat_id, region, category, code, n AS n_years, first_year, last_year,
       CASE WHEN n > 1 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope
FROM t
