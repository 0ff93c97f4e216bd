-- Merged figures with the code that their region had on the last day of their year.
SELECT m.stat_id, m.region, m.year, m.category, m.value,
       (SELECT p.code FROM region_code_periods p
        WHERE p.region_name = m.region AND coalesce(p.valid_from <= make_date(m.year, 12, 31), true)
          AND coalesce(p.valid_to > make_date(m.year, 12, 31), true)
        ORDER BY p.valid_from DESC NULLS LAST, p.period_id DESC, p.code DESC LIMIT 1) AS code,
       m.code AS latest_code
FROM merged m
