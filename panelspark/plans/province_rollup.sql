-- District cases and accidents added up to provinces, with the share recomputed from the sums.
WITH d AS (SELECT region_name, parent_code FROM region_codes WHERE level = 2 AND parent_code IS NOT NULL),
f AS (SELECT a.stat_id, d.parent_code, a.year, a.value AS cases, b.value AS accidents
      FROM stat_tables s JOIN merged a ON a.stat_id = s.stat_id AND a.category = s.categories[2]
      JOIN merged b ON b.stat_id = s.stat_id AND b.category = s.categories[3] AND b.region = a.region AND b.year = a.year
      JOIN d ON d.region_name = a.region
      WHERE s.categories[3] = '전체 사고건수')
SELECT f.stat_id, f.parent_code AS code, f.year, count(*) AS n_districts,
       (SELECT count(*) FROM d WHERE d.parent_code = f.parent_code) AS n_known,
       sum(cases) AS cases, sum(accidents) AS accidents,
       CASE WHEN sum(accidents) <> 0 THEN 100 * sum(cases) / sum(accidents) END AS share
FROM f GROUP BY f.stat_id, f.parent_code, f.year
