SELECT CASE WHEN descriptor IS NULL OR trim(descriptor) = '' THEN 'Unknown'
            ELSE regexp_extract(trim(descriptor), '^(\S+)', 1) END AS point_class,
       units, count(*) AS tags
FROM tag_points GROUP BY 1, 2
