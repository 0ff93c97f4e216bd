-- Consecutive downloads of a figure whose values differ.
WITH pe AS (SELECT stat_id, region, year, category, export_id, downloaded_at, max(value) AS v
            FROM cand GROUP BY stat_id, region, year, category, export_id, downloaded_at),
o AS (SELECT *, lead(export_id) OVER w AS to_export, lead(v) OVER w AS new_value FROM pe
      WINDOW w AS (PARTITION BY stat_id, region, year, category ORDER BY downloaded_at, export_id))
SELECT stat_id, region, year, category, export_id AS from_export, to_export, v AS old_value, new_value
FROM o WHERE to_export IS NOT NULL AND v <> new_value
