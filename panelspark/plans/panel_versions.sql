-- Every winner a figure has had: at each arrival, the latest download among the exports arrived by then.
WITH e AS (SELECT c.stat_id, c.region, c.year, c.category, c.export_id, f.downloaded_at, f.arrived_at,
                  max(c.value) AS value, arg_max(c.code, c.value) AS code
           FROM cand c JOIN export_files f USING (export_id) GROUP BY ALL),
m AS (SELECT DISTINCT stat_id, region, year, category, arrived_at AS moment FROM e),
w AS (SELECT m.stat_id, m.region, m.year, m.category, m.moment, e.export_id, e.code, e.value
      FROM m JOIN e ON e.stat_id = m.stat_id AND e.region = m.region AND e.year = m.year AND e.category = m.category
                   AND e.arrived_at <= m.moment
      QUALIFY row_number() OVER (PARTITION BY m.stat_id, m.region, m.year, m.category, m.moment
                                 ORDER BY e.downloaded_at DESC, e.export_id DESC) = 1),
c AS (SELECT *, lag(export_id) OVER (PARTITION BY stat_id, region, year, category ORDER BY moment) AS before FROM w),
k AS (SELECT * FROM c WHERE before IS NULL OR before <> export_id)
SELECT stat_id, region, code, year, category, value, export_id, moment AS valid_from,
       lead(moment) OVER (PARTITION BY stat_id, region, year, category ORDER BY moment) AS valid_to
FROM k
