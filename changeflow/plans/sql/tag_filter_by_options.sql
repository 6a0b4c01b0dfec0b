SELECT tag_webid, name, units FROM tag_points
WHERE point_type = 'Float32' AND units IN ('bar', 'degC', 'kW', '%') AND name LIKE '%A%.PV'
