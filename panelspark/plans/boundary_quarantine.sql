-- Boundary features set aside: no code key (first), or no geometry.
SELECT feature_id, set_id,
       CASE WHEN properties['REGION_CD'] IS NULL THEN 'no_code' ELSE 'no_geometry' END AS reason
FROM boundary_features
WHERE properties['REGION_CD'] IS NULL OR geometry IS NULL
