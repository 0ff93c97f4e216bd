-- Codes with data but no shape, and shapes without data, for the largest boundary set.
WITH d AS (SELECT code, count(*) AS n FROM panel WHERE code IS NOT NULL GROUP BY code),
s AS (SELECT code, count(*) AS n FROM layer WHERE set_id = (SELECT set_id FROM largest_set) GROUP BY code)
SELECT coalesce(d.code, s.code) AS code,
       CASE WHEN s.code IS NULL THEN 'no_shape' ELSE 'no_data' END AS side,
       CAST(coalesce(d.n, s.n) AS BIGINT) AS n
FROM d FULL OUTER JOIN s ON d.code = s.code
WHERE d.code IS NULL OR s.code IS NULL
