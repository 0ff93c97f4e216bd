-- Heading texts of every slice present in the panel.
SELECT DISTINCT export_id, year, category,
       CAST(year AS VARCHAR) || '년 ' || category AS title, '시도별 ' || category AS side_title
FROM panel
