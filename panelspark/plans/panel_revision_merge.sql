-- The merged current panel: latest download of each figure wins.
SELECT stat_id, region, code, year, category, value, export_id FROM merged
