-- Drawable boundary features keyed by region code.
SELECT feature_id, set_id, code, region_name, geometry_type, coordinates FROM layer
