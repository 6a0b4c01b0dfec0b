SELECT a.element_webid, a.name AS element_name, t.tag_webid, t.name AS tag_name, t.units
FROM asset_elements a LEFT JOIN tag_points t ON t.element_webid = a.element_webid
