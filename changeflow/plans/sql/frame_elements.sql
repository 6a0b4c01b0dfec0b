SELECT frame_id, element_webid, 'primary' AS relation FROM event_frames
UNION
SELECT frame_id, e AS element_webid, 'referenced' FROM (SELECT frame_id, element_webid AS p, unnest(referenced_elements) AS e FROM event_frames)
WHERE e IS NOT NULL AND e <> p
