-- Map layer of the busiest export's fullest slice against the largest boundary set.
WITH r AS (SELECT p.* FROM panel p JOIN fullest_slice USING (export_id, year, category)),
e AS (SELECT min(value) AS lo, max(value) AS hi FROM r)
SELECT r.line_no, l.feature_id, r.region, r.code, r.value,
       CASE WHEN e.hi <> e.lo THEN (r.value - e.lo) / (e.hi - e.lo) END AS intensity,
       l.geometry_type, l.coordinates
FROM r CROSS JOIN e JOIN layer l ON l.code = r.code AND l.set_id = (SELECT set_id FROM largest_set)
